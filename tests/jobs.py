"""The library job behind each result name, for tests that look jobs up by name."""

from acqlens.plans import building_blocks, ingest, insights, marts, reports
from acqlens.streaming import jobs as streams


def _jobs(module):
    return {
        name: getattr(module, name)
        for name in dir(module)
        if not name.startswith("_") and getattr(getattr(module, name), "__module__", None) == module.__name__
    }


JOBS = {**_jobs(reports), **_jobs(building_blocks), **_jobs(insights), **_jobs(ingest), **_jobs(marts), **_jobs(streams)}
