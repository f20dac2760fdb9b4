"""The whole catalogue workflow as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.operators import carry, corrections, publish, rebuild
from cuvee.plans.common import Tables
from cuvee.plans.matching import found_ratings
from cuvee.session import fresh_subdir, shared_dir
from cuvee.sources import files


def rebuild_catalogue(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Carries known scores to the newest harvests, matches the missing ones, applies corrections and publishes.

    The catalogue is written as JSON records to <out>/catalogue, in place of a former one as a whole, and the numbers
    of carried, matched and corrected rows to <out>/report. Returns the written records. Without out, a new folder
    under the shared folder is used.
    """
    t = Tables(spark, base)
    out = out or fresh_subdir(spark, "rebuilt")
    exported, _ = carry.export_with_carried_scores(t.listings())
    returns = t.returns()
    values = rebuild.values_by_name(found_ratings(t), corrections.pick_score_corrections(returns), corrections.pick_type_corrections(returns))
    shared_dir(spark)  # registers the folder for the checkpoint
    rows = rebuild.rebuilt(exported, t.shops(), values).checkpoint()
    written = files.publish_json(publish.publish_fill(rows), f"{out}/catalogue")
    files.write_csv(rebuild.rebuild_report(rows), f"{out}/report", single_file=True)
    return written
