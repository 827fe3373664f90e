"""The nightly run: every feed into stored silver, then gold, then the dashboards.

Each step leaves its result in the lakehouse and is repeatable, so a run that stopped
anywhere is finished by starting it again: a source whose load got as far as its
control row goes on from there, any other starts over from the mark it had.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.incremental import DEFAULT_WATERMARK
from lakeshore.plans import gold, reports
from lakeshore.plans.control import current_mark
from lakeshore.plans.entities import SPECS, EntitySpec
from lakeshore.plans.silver import SilverLoad
from lakeshore.sources.store import Lakehouse


def bring_up_to_date(lake: Lakehouse, spec: EntitySpec, bronze: DataFrame) -> None:
    """Load what is new in one feed.  A lakehouse that never loaded it, but whose given
    history has a mark, first takes everything up to that mark: silver then has what
    the mark says it has."""
    mine = F.col("source_name") == spec.source_name
    covered_from = None
    if lake.control.appended().where(mine).isEmpty():
        covered_from = DEFAULT_WATERMARK
        mark = current_mark(lake.control.read(), spec.source_name)
        if mark > DEFAULT_WATERMARK:
            SilverLoad(lake, spec, bronze, mark=DEFAULT_WATERMARK, upper=mark).run()
    SilverLoad(lake, spec, bronze, covered_from=covered_from).run()


def refresh_warehouse(lake: Lakehouse, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Load all ``feeds`` (by source name) side by side, refresh gold from stored silver
    and answer the dashboards from stored gold.  A feed that fails stops the run after
    the other loads, before gold is touched."""
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        loads = [pool.submit(bring_up_to_date, lake, SPECS[source], bronze)
                 for source, bronze in feeds.items()]
    for load in loads:
        load.result()
    return reports.dashboards(**gold.refresh_gold(lake))
