import pytest

from linemill.cli import main
from linemill.jobs.runner import JobRequest, Outcome, run_jobs
from tests.support import make_flow_line, write_files, read_output_lines


def snapshot_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_restart_skips_committed_jobs_and_reruns_incomplete_jobs(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"a": [make_flow_line("136", 1, 2), make_flow_line("137", 3, 4)]},
    )
    totals_job = JobRequest("flow_totals_job", source, str(tmp_path / "totals"))
    rank_job = JobRequest("flow_rank_job", totals_job.output, str(tmp_path / "ranked"))
    assert run_jobs(spark, [totals_job]) == [Outcome.COMMITTED]
    write_files(tmp_path / "ranked", {"part-99999": ["left by a stop"]})
    mtimes_before = snapshot_mtimes(tmp_path / "totals")

    statuses = run_jobs(spark, [totals_job, rank_job])
    assert statuses == [Outcome.ALREADY_COMMITTED, Outcome.COMMITTED]
    assert snapshot_mtimes(tmp_path / "totals") == mtimes_before
    assert read_output_lines(rank_job.output) == [
        "137\t3\t4\t7\t1\t7",
        "136\t1\t2\t3\t2\t10",
    ]
    (backup_dir,) = tmp_path.glob("_ranked.unfinished-*")
    assert read_output_lines(backup_dir) == ["left by a stop"]


def test_unrelated_directory_is_not_treated_as_incomplete_output(spark, tmp_path):
    write_files(tmp_path, {"in/a": ["x"], "out/notes.txt": ["keep"]})
    mtimes_before = snapshot_mtimes(tmp_path)
    request = JobRequest("word_count_job", f"{tmp_path}/in", f"{tmp_path}/out")
    assert run_jobs(spark, [request]) == [Outcome.FAILED]
    assert snapshot_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("job", "source", "output", "options", "message"),
    [
        ("no_such_job", "in", "second", {}, "unknown job"),
        ("word_count_job", "missing", "second", {}, "no such input"),
        ("word_count_job", "in", "second", {"strict": True}, "unexpected keyword"),
        ("log_routing_job", "in", "second", {}, "substring"),
        ("order_join_lookup_job", "in", "second", {}, "product file"),
        (
            "order_join_lookup_job",
            "in",
            "second",
            {"product_file": "/missing"},
            "no such input",
        ),
        ("word_count_job", "in", "first/inner", {}, "also writes"),
        ("word_count_job", "in/a", "in", {}, "overlaps the input"),
        ("word_count_job", "first", "in", {}, "overlaps the input"),
    ],
)
def test_invalid_job_list_is_rejected_before_any_write(
    spark, tmp_path, job, source, output, options, message
):
    write_files(tmp_path, {"in/a": ["x"]})
    valid_request = JobRequest("word_count_job", f"{tmp_path}/in", f"{tmp_path}/first")
    invalid_request = JobRequest(
        job, f"{tmp_path}/{source}", f"{tmp_path}/{output}", options
    )
    with pytest.raises((ValueError, FileNotFoundError), match=message):
        run_jobs(spark, [valid_request, invalid_request])
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_failure_blocks_only_downstream_jobs(spark, tmp_path, capsys):
    write_files(tmp_path / "in", {"a": [make_flow_line("136", 1, 2), "malformed"]})
    job_list = [
        "# nightly",
        f"flow_totals_job {tmp_path}/in {tmp_path}/totals --strict",
        f"flow_sort_job {tmp_path}/totals {tmp_path}/sorted --from-totals",
        f"log_cleaning_job {tmp_path}/in '{tmp_path}/all lines' --min-fields 1",
    ]
    write_files(tmp_path, {"jobs.txt": job_list})

    def read_statuses():
        return [
            line.rpartition("\t")[2] for line in capsys.readouterr().out.splitlines()
        ]

    assert main(["run", f"{tmp_path}/jobs.txt"]) == 1
    assert read_statuses() == ["failed", "failed", "committed"]
    write_files(tmp_path / "in", {"a": [make_flow_line("136", 1, 2)]})
    assert main(["run", f"{tmp_path}/jobs.txt", "--parallel", "3"]) == 0
    assert read_statuses() == ["committed", "committed", "already committed"]
