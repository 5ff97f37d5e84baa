"""Finds a job function by name among the job modules."""

import importlib
import pkgutil

import shelfwise.plans


def job_by_name(name):
    for info in pkgutil.iter_modules(shelfwise.plans.__path__):
        module = importlib.import_module(f"shelfwise.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise LookupError(name)
