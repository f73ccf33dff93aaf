"""The command line runs a job and writes its result."""

import uuid

from ridelake.__main__ import job_names, main
from ridelake.plans.ingest import ingest_landings
from ridelake.plans.lake import Lake
from tests.conftest import data_root
from tests.test_kept_lake import _deliveries
from tests.test_lake import DECLARED, _trip


def test_cli_lists_jobs_and_writes_a_result(spark, scratch):
    assert {"avg_total_by_month", "ingest_raw", "stream_ingest"} & set(job_names()) == {
        "avg_total_by_month",
        "ingest_raw",
    }
    out = f"{scratch}/cli_{uuid.uuid4().hex[:8]}"
    main(["run", "avg_total_by_month", f"{data_root()}/sf0.001", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["dtref", "media_total_mes"]
    assert written.count() > 0


def test_curate_rewrites_only_the_given_month(spark, scratch):
    root = f"{scratch}/cli_lake"
    lake = Lake(spark, root, "cli_test_").create()
    landings = _deliveries(spark, "a_2023-05.parquet", "a_2023-06.parquet")
    ingest_landings(lake, landings, [spark.createDataFrame([_trip(1, 1, 10.0), _trip(2, 2, 20.0)], DECLARED)])
    main(["curate", root, "202305"])
    rows = Lake(spark, root, "cli_read_").create().curated().collect()
    assert [(r.dtref, r.vendorid) for r in rows] == [(202305, 1)]
