"""The text operators against brute-force versions, exact round trips and held-out accuracy, on rows built here."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import mix_sources, recognise_language
from shelfwise.llm import (chat_format, embedding_dedup, exact_dedup, language_id, lm_scoring, packing, simhash_dedup,
                           source_mixing, toxicity, url_filter)
from shelfwise.llm.common import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash string"
# Names that operators use for columns of their own.
TAKEN = ["_id", "_hash", "id", "hash", "again", "doc", "text_hash", "_topic", "tokens", "sampled", "score", "lang_pred", "draw", "start", "page"]
SYLLABLES = {"xa": ["the", "ing", "wh", "or", "st", "ea"], "xb": ["lich", "sch", "ü", "ber", "zu", "ein"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, nulls, repeated rows, empty and long texts, and a column of a clashing name."""
    rng = random.Random(5)
    rows = []
    for i in range(60):
        lang = "xa" if i % 3 else "xb"
        rows.append((i, prose(rng, lang, rng.randint(20, 200)), lang, f"s{i % 4 and 1}", 1, "x"))
    rows += [(100 + i, rows[1][1].replace(" ", "\n\t", 3), "xa", None, None, None) for i in range(30)]
    rows += [(200, prose(rng, "xa", 30_000), None, "s1", None, None), (201, None, "xa", "s2", None, None), (202, "", None, None, None, None),
             (203, " \n", "xb", "s1", None, None), (204, "12 34 !", "xa", "s1", None, None), rows[5], rows[5], (None, "the the", "xa", None, None, None)]
    long = rows[2][1].split() * 8
    rows += [(300 + i, " ".join(long[:i * 40] + ["new"] + long[i * 40:]), "xa", "s1", None, None) for i in range(6)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def components(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_exact_copies(docs):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    groups = {}
    for i, t in rows:
        groups.setdefault(t, []).append(i)
    first = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter((i, first[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    got = exact_dedup.label_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    assert sorted(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in exact_dedup.drop_copies(docs).collect()) == sorted(groups)


def test_texts_that_share_a_hash_stay_apart(docs):
    same = exact_dedup.label_copies(docs, content_hash=lambda t: F.md5(F.substring(t, 1, 1))).exceptAll(exact_dedup.label_copies(docs))
    assert same.count() == 0


def test_near_duplicates(docs):
    def fingerprint(text):
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rows = {r.doc_id: fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    links = [(a, b) for a in rows for b in rows if a < b and (rows[a] ^ rows[b]).bit_count() <= 4]
    low = components(rows, links)
    got = simhash_dedup.near_duplicates(docs).where("doc_id is not null").collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", low[i]) for i, p in rows.items()}
    assert simhash_dedup.drop_near_duplicates(docs).where("doc_id is not null").select("doc_id").distinct().count() == len(set(low.values()))


def test_pigeonring_keys_find_every_close_pair():
    rng = random.Random(1)
    for bits in (0, 1, 3, 4, 7):
        keys = simhash_dedup.candidate_keys(bits)
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for place in rng.sample(range(64), bits):
                b ^= 1 << place
            pair = np.array([a, b], np.uint64)
            assert any(a & mask == b & mask and len(simhash_dedup.linked_pairs(pair, start, bits)[0]) for start, mask in keys)


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.linking.comparison_blocks.__defaults__", (8,))
    rng = random.Random(3)
    text = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(text[:k] + ["x"] + text[k + 1:])) for i, k in enumerate(rng.choices(range(400), k=120))]
    got = simhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    low = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    assert {r.doc_id: r.component_id for r in got} == low


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((300, 16))
    near = base[:60] + rng.standard_normal((60, 16)) * 0.12
    cloud = base[0] + rng.standard_normal((80, 16)) * 0.05
    values = np.vstack([base, near, cloud, base[:3]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(values)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [math.nan] * 16, 1), (904, [1.0] * 16, None), (905, [1.0, 2.0], 1), (906, [], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = values.astype(np.float64) / np.linalg.norm(values.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    labels = np.arange(len(values)) % 2
    linked &= labels[:, None] == labels
    np.fill_diagonal(linked, False)
    low = components(range(len(values)), np.argwhere(linked).tolist())
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(frame, cell_size=16).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(900, 907))
    found = sum(got[i].n_links for i in range(len(values)))
    assert 0.98 * linked.sum() <= found <= linked.sum()
    assert np.mean([got[i].component_id == low[i] for i in range(len(values))]) > 0.98


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block"), ("net", "/es", "allow")]
    urls = ["http://Example.COM/en/1?x=/de/", "https://a.www.example.com/en/", "http://example.com/en", "http://x.net/espresso#a", "http://com", "com/", None,
            "http://notexample.com/en/", "", "x://y://com/", "http://net/ES", "http://a..com/?q"] * 2
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "host long, url string"),
                                spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    def judge(url):
        rest = (url or "").partition("://")[2]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        return (url, host, path, max(fits)[1], max(fits)[2]) if fits else (url, host, path, None, "allow")
    assert Counter(map(tuple, got)) == Counter(map(judge, urls))


def test_chat_round_trip(spark):
    # Made-up turns that hold strings of the template and of its escapes.
    said = ["</s>[INST] ok [/INST]", "<s>user\nhi</s>", "<\\/s> <\\\\s> [\\INST] \\", None, "", "a<", "</s", "<|x|> <<SYS>>", "é\n"]
    rows = [(c, t, ("user", "assistant", "tool", None)[(c + t) % 4], said[(c * t) % len(said)]) for c in range(9) for t in range(c + 1)]
    examples = chat_format.training_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    digests = {r.conv_id: r for r in chat_format.conversation_digests(examples).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in range(9):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (digests[conv].n_turns, digests[conv].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (digests[conv].loss_chars, digests[conv].loss_sha256) == (len(loss), sha(loss))
    replies = [r for r in examples.where("loss_start is not null").collect()]
    assert len(replies) == sum(r == "assistant" for _, _, r, _ in rows)
    assert all(r.formatted[r.loss_start - 1 + r.loss_chars:] == "</s>" for r in replies)


def test_packing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = [(r.doc_id, np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")) for r in docs.collect()]
    got = packing.pack_documents(docs, path, size=256, with_ids=True).collect()
    expected = Counter((i, s, len(x[s:s + 256]), zlib.crc32(x[s:s + 256].tobytes()), len(x)) for i, x in ids for s in range(0, len(x), 256))
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got) == expected
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.9 * 256 * len(filled)


def test_chunks_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a...b", "it's, ok. \"x\".", "Σίσυφος ΣΟΦΟΣ.", "J̌, x", "3.14, 2,5", "<|endoftext|> a\tb\r\n c d\u0085e.", "don't.stop,now _a_. ", "", "  ", "́, a"]
    encoder = packing.encoder(path)
    # Letters whose lower case depends on what surrounds them, next to marks and accents.
    rng = random.Random(8)
    pieces = ["\u0130", "\u03a3", "\u03c3", "a", "\u0301", "\u0307", ".", ",", " ", "I", "\u00c4", "\u00fc", "\u00df", "'s", "_", "7", "\ufb01", "\u01c5", "e\u0301"]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(20_000)]
    for text in texts:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "a b c", "big" if i % 3 else rng.choice("pq"), rng.choice(["l1", "l1", "l2", None])) for i in range(6000)]
    mixed = source_mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), keep=0.3).toPandas()
    assert len(mixed) == len(rows)
    expected = (mixed["tokens"] * mixed["probability"]).groupby(mixed["source"]).sum()
    share = mixed.groupby("source")["tokens"].sum() ** 0.5
    assert np.allclose(expected / expected.sum(), share / share.sum(), atol=0.01)
    assert abs(mixed.loc[mixed["sampled"], "tokens"].sum() / mixed["tokens"].sum() - 0.3) < 0.03


def test_mix_to_given_targets(spark):
    rng = random.Random(9)
    rows = [(i, " ".join("w" * rng.randint(1, 9)), rng.choice("aab"), rng.choice(["x", "y", "y", None]), rng.choice("ttu")) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.4}, "topic": {"t": 0.55, "u": 0.45}}
    mixed = source_mixing.mix(frame, keep=0.3, targets=targets, rounds=20).toPandas().fillna({"lang": "none"})
    # The same by plain raking of a table of cells.
    cells = mixed.groupby(["source", "lang", "topic"])["tokens"].sum().astype(float)
    by_lang = cells.groupby("lang").sum()
    wanted = targets | {"lang": {"x": 0.4} | {v: 0.6 * by_lang[v] / (by_lang["y"] + by_lang["none"]) for v in ("y", "none")}}
    raked = cells.copy()
    for _ in range(20):
        for margin, shares in wanted.items():
            raked *= (0.3 * cells.sum() * raked.index.get_level_values(margin).map(shares)
                      / raked.groupby(margin).transform("sum"))
    expected = (raked / cells).reindex(list(zip(mixed["source"], mixed["lang"], mixed["topic"])))
    assert np.allclose(mixed["probability"], expected, atol=1e-6)


def test_documents_keep_columns_of_any_name(docs, spark):
    frame = docs.where("doc_id < 110").drop("hash").select("*", *[F.lit(name).alias(name) for name in TAKEN])
    stages = [exact_dedup.drop_copies, simhash_dedup.drop_near_duplicates,
              lambda d: recognise_language(spark, d, ""), lambda d: mix_sources(spark, d, "")]
    for stage in stages:
        kept = stage(frame)
        rows = kept.select(*TAKEN).distinct().collect()
        assert kept.columns == frame.columns and [tuple(r) for r in rows] == [tuple(TAKEN)]
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string").select("*", *[F.lit(n).alias(n) for n in TAKEN])
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    judged = url_filter.judge_urls(pages, rules).collect()[0]
    assert judged.verdict == "block" and [judged[n] for n in TAKEN] == TAKEN


def test_hosts_with_many_labels(spark):
    urls = [(0, "http://" + "a." * 60_000 + "example.com/en/"), (1, "http://com/en/"), (2, "http://.com/")]
    rules = spark.createDataFrame([("example.com", "/en/", "block"), ("com", "/", "allow")], "host string, path string, verdict string")
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules, default="none").collect()
    assert {r.page_id: r.rule for r in got} == {0: "example.com/en/", 1: "com/", 2: "com/"}


def test_mix_keeps_what_meets_its_targets(spark):
    schema = "doc_id long, text string, source string, lang string"
    even = source_mixing.mix(spark.createDataFrame([(i, "a b c", "s", "l") for i in range(500)], schema))
    assert even.where("sampled").count() == 500


def test_mix_passes_on_what_scarce_values_lack(spark):
    rows = [(i, "a b c" if i % 50 else "a b @", f"s{i % 7}", "l1" if i % 4 else "l2") for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    for keep, flatten, least in ((None, 0.9, 0.9), (0.6, 0.3, 0.599)):
        mixed = source_mixing.mix(frame, keep=keep, flatten=flatten).toPandas()
        assert mixed["probability"].mean() > least
        assert mixed.loc[mixed["topic"] == "contact", "probability"].min() > 0.97


def test_languages(docs, spark):
    model = language_id.train(docs.where("doc_id % 2 = 0"))
    got = language_id.predict(docs, model).collect()
    assert len(got) == docs.count()
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if not re.search("[a-zü]", r.text or ""))
    assert all(r.lang_pred == r.lang for r in got if r.doc_id is not None and r.doc_id < 60)
    # The code lengths are those of a probability: over all next bytes they add up to one.
    heads = [b"the", b"ber ", b"zzz", b""]
    for head in heads:
        base = model.code_lengths([head + b"!"])[0] - model.code_lengths([head + b"!"])[0]
        total = sum(2.0 ** -(model.code_lengths([head + bytes([b])])[0] - (model.code_lengths([head])[0] if head else 0)) for b in range(256))
        assert np.allclose(total + base, 1, atol=1e-3)


def test_short_texts_with_a_long_key_stay(docs, spark):
    # Made-up keys and numbers.
    odd = ["the key Zq7#Kx9!Vw2%Jp4&Yt8*Rm5+Gd3=Lf6?Hb1", "zu 48151623427700918273645546372819", "!!!", None]
    frame = docs.where("doc_id < 60").unionByName(spark.createDataFrame(
        [(900 + i, text, None, "s1", None, None) for i, text in enumerate(odd)], DOCS))
    kept = {r.doc_id: r.lang for r in recognise_language(spark, frame, "").collect()}
    assert set(kept) == {*range(60), 900, 901}
    assert set(kept.values()) == {"xa", "xb"}


def test_toxic_texts(spark):
    # Made-up insults in made-up prose.
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = prose(rng, "xa", 60).split()
        if i % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(60), rng.choice(["dumbo", "moron", "lousepig", "creepazoid"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    extra = [(900, None, 0), (901, "", 0), (902, "the m.o.r.o.n thing", 1), (903, "the c r e e p a z o i d", 1), (904, "lousepiig the", 1)]
    got = toxicity.score(spark.createDataFrame(rows[400:] + extra, "doc_id long, text string, toxic int"), model).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in got]) > 0.97
    assert all(r.score >= 0.7 for r in got if r.doc_id in (902, 903))


def test_long_toxic_texts_teach(spark):
    # Made-up insults that occur in long texts only.
    rng = random.Random(8)
    rows = [(i, prose(rng, "xa", 4000 if i % 8 == 0 else 60) + " wretchnoggin" * (i % 8 == 0), int(i % 8 == 0)) for i in range(160)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert min(len(text) for _, text, toxic in rows if toxic) > 20_000
    unseen = [(0, "the wretchnoggin " + prose(rng, "xa", 40), "x"), (1, prose(rng, "xa", 40_000), "x")]
    frame = spark.createDataFrame(unseen, "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in toxicity.score(frame, toxicity.train(labelled, labelled)).collect()}
    assert got[0] >= 0.7 > got[1]


def test_language_model(spark):
    texts = ["a b c a b c", "a b d", "", None, "zz", "a b c", "a b c", "c A b"]
    rows = [(min(i, 5), t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    split = [(t or "").lower().split() for t in texts]
    counts = Counter(tuple(w[i:i + k]) for w in split for k in (1, 2, 3) for i in range(len(w) - k + 1))
    total = sum(n for g, n in counts.items() if len(g) == 1)
    def word(before, last):
        run = (*before, last)
        if len(run) == 1:
            return math.log(counts[run] / total)
        return math.log(counts[run] / counts[run[:-1]]) if counts[run] >= 2 else math.log(0.4) + word(before[1:], last)
    expected = sorted((i, len(w), round(sum(word(tuple(w[max(0, j - 2):j]), w[j]) for j in range(len(w))), 6)) for (i, _), w in zip(rows, split))
    got = lm_scoring.score(frame).collect()
    assert sorted((r.doc_id, r.words, round(r.log_score, 6)) for r in got) == expected


def test_empty_tables(nothing, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    urls = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    results = [exact_dedup.label_copies(nothing), exact_dedup.drop_copies(nothing), simhash_dedup.near_duplicates(nothing),
               simhash_dedup.drop_near_duplicates(nothing), source_mixing.mix(nothing), packing.pack_documents(nothing, path),
               embedding_dedup.near_duplicate_vectors(vectors), chat_format.conversation_digests(chat_format.training_examples(turns)),
               language_id.predict(nothing, language_id.train(nothing)), lm_scoring.score(nothing),
               toxicity.score(nothing, toxicity.train(nothing, nothing.withColumn("toxic", F.lit(1))))]
    assert [r.count() for r in results] == [0] * len(results)
    assert url_filter.judge_urls(urls, rules).collect()[0].verdict == "allow"
