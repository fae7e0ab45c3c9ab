"""The command line lists and runs jobs."""

from streamtables.__main__ import jobs, main
from tests.streams import new_dir


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(jobs()) > 60
    assert all(line.split(": ", 1)[1] for line in lines)


def test_run_writes_the_result(spark, small_dir):
    out = new_dir() + "/rollup"
    main(["run", "city_rollup", "--data", small_dir, "--out", out])
    assert spark.read.parquet(out).where("grouping_id = 3").count() == 1
