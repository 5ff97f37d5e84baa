"""Mixing documents to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic.  The tokens of the
cells are scaled to the wanted total of each source, then of each language, then
of each topic, and so on until all three agree.  What a cell keeps of its tokens
is the probability with which its documents are sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import broadcast_if_small, unit_interval
from shelfwise.session import materialize

MARGINS = ("source", "lang", "topic")

# Words that place a document in a topic; the first topic that has one of its words wins.
TOPICS = {
    "legal": ("license", "licence", "copyright", "warranty", "liability"),
    "contact": ("@", "phone", "e-mail", "email"),
    "web": ("http://", "https://", "www.", "cookie"),
}


def topic_of(text: Column) -> Column:
    """The topic whose marker words a text holds; ``general`` without any."""
    topic = F.lit("general")
    lower = F.lower(text)
    for name, words in reversed(TOPICS.items()):
        found = F.lit(False)
        for word in words:
            found = found | F.contains(lower, F.lit(word))
        topic = F.when(found, name).otherwise(topic)
    return topic


def named_value(value: Column) -> Column:
    """A source or language as the name of a cell; null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def wanted_weights(targets: dict[str, dict[str, float]], flatten: float) -> Column:
    """The relative weight wanted of each (margin, value) with ``t`` tokens.

    It is the share in ``targets`` where the margin has any; what these shares
    leave of one goes to the margin's other values in proportion to their tokens.
    Margins without targets weigh their values by tokens to the power ``flatten``.
    """
    weight = F.pow("t", F.lit(flatten))
    for margin, shares in targets.items():
        names = [F.lit(value) if margin == "topic" else named_value(F.lit(value)) for value in shares]
        share = F.try_element_at(F.create_map(*[x for pair in zip(names, map(F.lit, map(float, shares.values()))) for x in pair]), F.col("value"))
        others = F.sum(F.when(share.isNull(), F.col("t"))).over(Window.partitionBy("margin"))
        rest = F.lit(max(0.0, 1.0 - sum(shares.values()))) * F.col("t") / others
        weight = F.when(F.col("margin") == margin, F.coalesce(share, rest)).otherwise(weight)
    return weight


def margin_targets(cells: DataFrame, keep: float | None, flatten: float,
                   targets: dict[str, dict[str, float]]) -> tuple[DataFrame, float]:
    """The tokens wanted of each source, language and topic (margin, value, target), and their share of all tokens.

    The wanted share of each value is proportional to its weight, see
    ``wanted_weights``.  Without ``keep``, the total is what stays when no value has
    more than its wanted share of the corpus; the smallest of the three totals
    holds for all.  A value with less text than wanted stays whole, and the
    others of its kind share what it lacks.
    """
    totals = None
    for margin in MARGINS:
        part = cells.groupBy(F.lit(margin).alias("margin"), F.col(margin).alias("value")).agg(F.sum("tokens").cast("double").alias("t"))
        totals = part if totals is None else totals.unionByName(part)
    totals = materialize(totals.where("t > 0").withColumn("power", wanted_weights(targets, flatten)))
    sums = totals.groupBy("margin").agg(F.sum("t").alias("all"), F.sum("power").alias("powers"))
    stays = F.least(F.col("t"), F.col("all") * F.col("power") / F.col("powers"))
    found = totals.join(F.broadcast(sums), "margin").groupBy("margin", "all", "powers").agg(F.sum(stays).alias("stays")).collect()
    if not found:
        return totals.select("margin", "value", F.col("t").alias("target")), 1.0 if keep is None else keep
    everything = found[0]["all"]
    total = min(r["stays"] for r in found) if keep is None else keep * everything
    scales = {r["margin"]: total / r["powers"] for r in found}
    while True:
        scale = F.lit(0.0)
        for margin, factor in scales.items():
            scale = F.when(F.col("margin") == margin, F.lit(factor)).otherwise(scale)
        wanted = F.col("power") * scale
        short = wanted >= F.col("t")
        left = totals.groupBy("margin").agg(F.sum(F.when(short, F.col("t")).otherwise(0.0)).alias("whole"),
                                            F.sum(F.when(short, 0.0).otherwise(F.col("power"))).alias("powers")).collect()
        filled = {r["margin"]: (total - r["whole"]) / r["powers"] if r["powers"] > 0 else scales[r["margin"]] for r in left}
        if all(filled[m] <= scales[m] * (1 + 1e-9) for m in scales):
            return totals.select("margin", "value", F.least(F.col("t"), wanted).alias("target")), total / everything
        scales = filled


def raked_cells(cells: DataFrame, keep: float | None, flatten: float, rounds: int,
                targets: dict[str, dict[str, float]]) -> DataFrame:
    """Adds probability to cells (source, lang, topic, tokens), and returns them without tokens.

    A cell never keeps more than it has; its weight goes on growing while its
    source, language or topic is short, so the other cells there fill the gap.
    """
    wanted_tokens, share = margin_targets(cells, keep, flatten, targets)
    raked = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin in MARGINS:
        wanted = wanted_tokens.where(F.col("margin") == margin).select(F.col("value").alias("_value"), F.col("target").alias(f"{margin}_target"))
        raked = raked.join(wanted, F.col(margin) == F.col("_value"), "left").drop("_value")
    kept = F.least(F.col("tokens").cast("double"), F.col("weight"))
    for done in range(rounds):
        for margin in MARGINS:
            total = F.sum(kept).over(Window.partitionBy(margin))
            raked = raked.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"{margin}_target") / total).otherwise(0.0))
        if done % 2:
            raked = materialize(raked)
    return materialize(raked.select(*MARGINS, F.when(F.col("tokens") > 0, kept / F.col("tokens"))
                                    .otherwise(F.lit(share)).alias("probability")))


def mix(docs: DataFrame, keep: float | None = None, flatten: float | None = None, rounds: int = 10,
        topic: Column | None = None, seed: int = 11, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Samples documents (doc_id, text, source, lang) so that sources, languages and topics meet their target weights.

    ``targets`` has the wanted share of the tokens by value, for any of source,
    lang and topic, such as ``{"lang": {"en": 0.6, "de": 0.4}}``.  Values it
    leaves out share the rest.  Without targets, ``flatten`` is how far large
    values are scaled down: 1 leaves their shares as they are, 0 makes them
    equal.  How much text stays follows from all this, and a corpus that meets
    its targets stays whole; ``keep`` sets another share of all tokens.  By
    default ``flatten`` is 0.9, so that most text stays, and 0.5 with ``keep``.

    Adds topic, tokens (words between white space), probability and sampled
    (whether the document is in the mix) to every row; existing columns of
    these names are replaced.  The topic is ``topic``, else a column of that
    name, else found by marker words in the text.

    A null source or language is a value of its own.  A null text has no tokens,
    and a null topic is general.  The draw depends on doc_id and text only, so a
    rerun gives the same mix, and repeated rows are in or out together.
    """
    if flatten is None:
        flatten = 0.9 if keep is None else 0.5
    kept = [c for c in docs.columns if c.lower() not in ("topic", "tokens", "probability", "sampled")]
    if topic is None:
        topic = F.col("topic").cast("string") if "topic" in docs.columns else topic_of(F.col("text"))
    # As one column, the documents can have columns of any name.
    tagged = docs.select(
        F.struct(*kept).alias("doc"), F.coalesce(topic, F.lit("general")).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
        unit_interval("doc_id", F.xxhash64("text"), F.lit(seed)).alias("draw"))
    named = {"source": named_value(F.col("doc.source")), "lang": named_value(F.col("doc.lang")), "topic": F.col("topic")}
    cells = materialize(tagged.groupBy(*[v.alias(k) for k, v in named.items()]).agg(F.sum("tokens").alias("tokens")))
    chances = raked_cells(cells, keep, flatten, rounds, targets or {}).select(
        *[F.col(m).alias(f"cell_{m}") for m in MARGINS], "probability")
    same = [named[m] == F.col(f"cell_{m}") for m in MARGINS]
    return (tagged.join(broadcast_if_small(chances), same[0] & same[1] & same[2])
            .select("doc.*", "topic", "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled")))
