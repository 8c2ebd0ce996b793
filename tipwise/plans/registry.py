"""Look up a named job or report by its name."""

from __future__ import annotations

import importlib

MODULES = ["tipwise.plans.reports", "tipwise.plans.series_reports",
           "tipwise.plans.model_jobs", "tipwise.plans.features",
           "tipwise.streaming.jobs"]


def report_function(name: str):
    for mod in MODULES:
        try:
            module = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
