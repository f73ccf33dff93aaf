"""A log of ingested files stays small and loses nothing while it is followed.  Files are made up for the test."""

import glob

from pyspark.sql.types import StructType

from ridelake.plans.status_log import STATUS_COLUMNS, FollowedRows, StatusLog
from ridelake.plans.storage import run_folder
from ridelake.streaming import start_log_follower


def _status(spark, first, end, status=200):
    rows = spark.range(first, end, 1, 1).selectExpr("id AS delivery_id", f"{status} AS status", "'updated' AS action")
    return rows.to(StructType.fromDDL(STATUS_COLUMNS))


def _follow(log, root):
    start_log_follower(log, f"{root}/followed", f"{root}/checkpoint", available_now=True, max_parts=5).awaitTermination()
    return sorted(r.delivery_id for r in FollowedRows(log.spark, f"{root}/followed").read().collect())


def test_followers_see_each_row_once_however_far_behind(spark):
    root = run_folder(spark, "t_status_log")[0]
    log = StatusLog(spark, f"{root}/log", every=2)
    for batch in [0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 8, 9]:  # two run again after a failure
        if batch == 1:
            assert _follow(log, root) == [0, 1]
        log.add(_status(spark, 2 * batch, 2 * batch + (0 if batch == 3 else 2)), batch)  # one brings nothing
    log.add(_status(spark, 99, 100, status=500), 10)
    expected = [i for i in range(20) if i // 2 != 3]
    assert sorted(r.delivery_id for r in log.read().collect()) == [*expected, 99]
    assert _follow(log, root) == expected
    assert _follow(log, root) == expected
    # At most four parts of one batch and of two, and two of four and one of eight so far.
    assert len(glob.glob(f"{root.removeprefix('file:')}/log/size=*/place=*/*.parquet")) <= 11


def test_an_epoch_that_runs_again_keeps_what_it_wrote(spark):
    root = run_folder(spark, "t_followed")[0]
    log = StatusLog(spark, f"{root}/log")
    log.add(_status(spark, 1, 3), 0)
    followed = FollowedRows(spark, f"{root}/followed")
    followed.add(log.read(), 0)
    followed.add(log.read().limit(0), 0)  # its part was overwritten meanwhile
    followed.add(log.read(), 1)  # the copy
    assert sorted(r.delivery_id for r in followed.read().collect()) == [1, 2]
