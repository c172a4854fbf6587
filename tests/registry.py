"""Query name to library function, for tests that run queries by name."""

from linewise.plans import batch, changes, estimates, insights, kpis, quality, sequences
from linewise.streaming import jobs as streaming_jobs
from linewise.streaming import live

MODULES = [kpis, quality, sequences, batch, changes, estimates, insights, streaming_jobs, live]


def _collect():
    from linewise.plans.reference_sql import all_statements

    found = {}
    for name in all_statements():
        for module in MODULES:
            fn = getattr(module, name, None)
            if callable(fn):
                found[name] = fn
                break
    return found


QUERIES = _collect()
