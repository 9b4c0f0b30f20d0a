"""End-to-end tests that run the file jobs via the CLI and read their outputs without Spark."""

import datetime as dt
import random
from itertools import permutations

import pytest

from linemill.cli import main
from linemill.jobs.files import summarize_compaction
from linemill.jobs.orders import join_orders
from linemill.sources.text import read_output
from tests import brute_force
from tests.odd_rows import SMALL_FILES
from tests.support import (
    assert_same_rows,
    make_flow_line,
    get_physical_plan,
    settings,
    write_files,
    read_output_bytes,
    read_output_lines,
)

WORD_LINES = ["red fish", "red  fish", " blue", "blue fish  ", "", "   ", 'Red\t"fish"']
EXPECTED_WORD_COUNTS = ["\t3", 'Red\t"fish"\t1', "blue\t2", "fish\t3", "red\t2"]

# Synthetic phone numbers and IP addresses.
FLOW_LINES = [
    "1\t13600000001\t10.0.0.1\ta.example.com\t100\t900\t200",
    "2\t13600000001\t10.0.0.2\t50\t50\t200",
    "3\t13700000002\t10.0.0.3\t\t900\t100\t404",
    "4\t13900000003\t10.0.0.4\tb.example.com\t3000000000\t1\t200",
    "5\t15000000004\t10.0.0.5\tc.example.com\t7\t0\t500\t\t",
]
INVALID_FLOW_REASONS = {
    "": "too_few_fields",
    "6\t1\tx\t 1\t2\t200": "bad_up",
    "7\t1\t1\t1.5\t2": "bad_down",
}
EXPECTED_FLOW_TOTALS = [
    "13600000001\t150\t950\t1100",
    "13700000002\t900\t100\t1000",
    "13900000003\t3000000000\t1\t3000000001",
    "15000000004\t7\t0\t7",
]

ORDER_LINES = ["A1\t01\t2", "A2\t02\t007", "A3\t1\t5", "A4\t03\t1", "A1\t01\t2"]
PRODUCT_LINES = ["01\t钢笔", "02\tink", "", "02\tblue ink", "04\tunsold"]


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, tmp_path, output):
    """Return a helper that writes input files, runs a job and checks its exit code and _SUCCESS marker."""

    def run_job(job, files, *options, exit_code=0):
        input_dir = write_files(tmp_path / "input", files)
        assert main([job, input_dir, str(output), *options]) == exit_code
        assert (output / "_SUCCESS").exists() == (exit_code == 0)

    return run_job


@pytest.mark.parametrize(
    "command",
    [
        "word_count_job --combine",
        "word_count_job --no-combine",
        "small_files_word_count_job",
    ],
)
def test_word_counts(run, output, command):
    job, *options = command.split()
    run(
        job,
        {"a": WORD_LINES[:3], "deep/b": WORD_LINES[3:], "_skipped": ["red"]},
        *options,
    )
    assert read_output_lines(output) == EXPECTED_WORD_COUNTS


def test_totals_quarantine_all_invalid_lines(run, output):
    run(
        "flow_totals_job", {"a.log": FLOW_LINES, "b c.log": [*INVALID_FLOW_REASONS] * 2}
    )
    assert read_output_lines(output) == EXPECTED_FLOW_TOTALS
    expected = [
        f"{reason}\tb c.log\t{line}" for line, reason in INVALID_FLOW_REASONS.items()
    ] * 2
    assert sorted(read_output_lines(output / "_quarantine/traffic")) == sorted(expected)


def test_bucketed_totals(run, output):
    run("flow_totals_job", {"a.log": FLOW_LINES}, "--bucketed", "--strict")
    buckets = [
        read_output_lines(output / f"bucket={bucket_id}") for bucket_id in range(5)
    ]
    assert buckets == [
        EXPECTED_FLOW_TOTALS[:1],
        EXPECTED_FLOW_TOTALS[1:2],
        [],
        EXPECTED_FLOW_TOTALS[2:3],
        EXPECTED_FLOW_TOTALS[3:],
    ]
    assert (output / "bucket=2").is_dir()


@pytest.mark.parametrize("job", ["flow_totals_job", "flow_totals_bucketed_job"])
def test_prefix_mapping_is_configurable(run, output, job):
    run(job, {"a.log": FLOW_LINES}, "--buckets", "15=0,139=0")
    assert [read_output_lines(output / f"bucket={n}") for n in range(2)] == [
        EXPECTED_FLOW_TOTALS[2:],
        EXPECTED_FLOW_TOTALS[:2],
    ]


@pytest.mark.parametrize(
    ("job", "files"),
    [
        ("flow_totals_job", {"a.log": [*FLOW_LINES, ""]}),
        ("flow_sort_job", {"a.log": [*FLOW_LINES, "1\t2"]}),
        ("order_join_folder_job", {"order.txt": ["A\t01\tx"], "pd.txt": ["01\tink"]}),
        ("order_join_folder_job", {"order.txt": ORDER_LINES, "pd.txt": ["01"]}),
    ],
)
def test_strict_mode_writes_nothing_on_invalid_input(run, output, job, files):
    run(job, files, "--strict", exit_code=1)
    assert not output.exists()


def test_total_overflow_fails_job(run):
    run(
        "flow_totals_job", {"a.log": [make_flow_line("136", 2**62, 0)] * 2}, exit_code=1
    )


def test_line_order_does_not_cause_intermediate_overflow(run, output):
    orderings = enumerate(permutations([2**62, 2**62, -(2**62)]))
    run(
        "flow_totals_job",
        {
            "a.log": [
                make_flow_line(n, up, 0)
                for n, up_values in orderings
                for up in up_values
            ]
        },
    )
    assert read_output_lines(output) == [f"{n}\t{2**62}\t0\t{2**62}" for n in range(6)]


def test_sort_is_global_across_files(cluster, run, output):
    rng = random.Random(2)
    records = [
        (rng.choice("abé"), rng.randint(-3, 9), rng.randint(0, 9)) for _ in range(400)
    ]
    records += [("same", 4, 4)] * 200
    rng.shuffle(records)
    run(
        "flow_sort_job",
        {f"{n}.log": [make_flow_line(*r) for r in records[n::6]] for n in range(6)},
    )
    records.sort(key=lambda record: (-record[1] - record[2], record))
    expected = [f"{phone}\t{up}\t{down}\t{up + down}" for phone, up, down in records]
    assert read_output_lines(output) == expected
    assert len(list(output.glob("part-*"))) > 4
    with settings(cluster, {"spark.sql.files.maxPartitionBytes": "200"}):
        numbered_df = read_output(cluster, output, "line string", numbered=True)
        assert_same_rows(
            numbered_df, [(line, pos) for pos, line in enumerate(expected, 1)]
        )


def test_sort_accepts_totals_as_input(run, output):
    run("flow_sort_job", {"part-0": EXPECTED_FLOW_TOTALS}, "--from-totals")
    assert read_output_lines(output) == [
        EXPECTED_FLOW_TOTALS[2],
        EXPECTED_FLOW_TOTALS[0],
        EXPECTED_FLOW_TOTALS[1],
        EXPECTED_FLOW_TOTALS[3],
    ]


def test_routing_sorts_both_outputs(cluster, run, output):
    target_lines = [f"http://{n % 40}.example.org/é" for n in range(90)]
    other_lines = [
        "",
        "HTTP://EXAMPLE.ORG",
        "http://exampleXorg.test",
        "\U0001f600",
        "\uff5e",
    ] * 20
    run(
        "log_routing_job",
        {"a": other_lines + target_lines},
        "--substring",
        "example.org",
    )
    assert read_output_lines(output / "route=target") == sorted(target_lines)
    assert read_output_lines(output / "route=other") == sorted(other_lines)


def test_routing_by_rules(run, output):
    run(
        "log_multi_route_job",
        {"a": ["b a=1", "b", "", "b"]},
        "--rules",
        "a=1=one",
        "b=two",
    )
    routes = {
        route: read_output_lines(output / f"route={route}")
        for route in ("one", "two", "other")
    }
    assert routes == {"one": ["b a=1"], "two": ["b", "b"], "other": [""]}


def test_cleaning_preserves_valid_lines_byte_for_byte(run, output, tmp_path):
    # The invalid UTF-8 byte is intentional.
    expected = b"a b c d e f g h i j k \xff  \n a b c d e f g h i j k\na  b c d e f g h i j k\n"
    run(
        "log_cleaning_job",
        {"a": b"a b c d e f g h i j k   \n\n              \n" + expected},
    )
    assert read_output_bytes(output) == expected
    assert main(["log_cleaning_job", str(output), str(tmp_path / "again")]) == 0
    assert read_output_bytes(tmp_path / "again") == expected


def test_folder_join_is_sorted_by_pid(cluster, run, output):
    run(
        "order_join_folder_job",
        {"x/order.txt": [*ORDER_LINES, "A5\t01\tx"], "pd.txt": PRODUCT_LINES},
    )
    expected = [
        "A1\t钢笔\t2",
        "A1\t钢笔\t2",
        "A2\tblue ink\t7",
        "A4\tnull\t1",
        "A3\tnull\t5",
    ]
    assert read_output_lines(output) == expected
    assert read_output_lines(output / "_quarantine/orders") == [
        "bad_amount\tx/order.txt\tA5\t01\tx"
    ]
    assert read_output_lines(output / "_quarantine/products") == [
        "empty_line\tpd.txt\t"
    ]


def test_lookup_join_passes_amounts_through(run, output, tmp_path):
    products_dir = write_files(tmp_path / "products", {"pd.txt": PRODUCT_LINES})
    files = {"sales": [*ORDER_LINES[1:], "A5\t01\tx", "A6\t01"]}
    run("order_join_lookup_job", files, "--product-file", f"{products_dir}/pd.txt")
    expected = [
        "A2\tblue ink\t007",
        "A1\t钢笔\t2",
        "A5\t钢笔\tx",
        "A3\tnull\t5",
        "A4\tnull\t1",
    ]
    assert read_output_lines(output) == expected
    assert read_output_lines(output / "_quarantine/orders") == [
        "too_few_fields\tsales\tA6\t01"
    ]


@pytest.mark.parametrize("lookup", [False, True])
def test_join_returns_written_rows_without_rescanning_input(spark, tmp_path, lookup):
    files = {"order": ["B\t2\t1", "\ufeffA\t1\t1"], "pd": ["1\tnull"]}
    input_dir = write_files(tmp_path / "input", files)
    options = {"lookup": True, "product_file": f"{input_dir}/pd"} if lookup else {}
    joined_df = join_orders(
        spark, input_dir + "/order" * lookup, str(tmp_path / "output"), **options
    )
    assert "Join" not in get_physical_plan(joined_df) and not any(
        input_dir in f for f in joined_df.inputFiles()
    )
    assert_same_rows(joined_df.drop("amount"), [("\ufeffA", "null"), ("B", None)])


def test_join_uses_last_product_line_across_files_and_splits(spark, run, output):
    product_updates = [f"01\tname {n * 7 % 100}" for n in range(100)]
    files = {
        "order": ["A\t01\t1"],
        "pd!": product_updates,
        "pd a": ["01\tfrom an earlier file"],
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        run("order_join_folder_job", files)
    assert read_output_lines(output) == ["A\tname 93\t1"]


def test_compaction_preserves_all_lines_per_folder(spark, run, output):
    large_folder_files = {
        f"large/{n}": b"line %d\r\nsame\r\nsame" % n for n in range(120)
    }
    files = {**SMALL_FILES, **large_folder_files, "/".join(["é" * 100] * 3): b"deep"}
    run("compaction_job", files, "--target-bytes", "200")
    visible_files = brute_force.filter_hidden_files(
        [{"file_path": path} for path in files]
    )
    paths = [file["file_path"] for file in visible_files]
    paths_by_folder = brute_force.group_by_key(
        (path.rpartition("/")[0], path) for path in paths
    )
    manifest_df = spark.read.parquet(f"{output}/_manifest/folders")
    partition_names = dict(manifest_df.select("folder", "name").collect())
    expected = []
    for folder, file_paths in paths_by_folder.items():
        lines = [
            line
            for path in file_paths
            for line in brute_force.decode_lines(files[path])
        ]
        part_contents = [
            part.read_bytes()
            for part in output.glob(f"name={partition_names[folder]}*/part-*")
        ]
        assert sorted(b"".join(part_contents).decode().split("\n")[:-1]) == sorted(
            lines
        )
        total_bytes = sum(map(len, part_contents))
        num_parts = len(part_contents)
        assert total_bytes / 400 <= num_parts <= 1 + total_bytes / 100
        expected.append((folder, len(file_paths), len(lines), total_bytes, num_parts))
    assert_same_rows(summarize_compaction(spark, str(output)), expected)


def test_compaction_commits_nothing_if_input_file_would_be_skipped(run, output):
    run("compaction_job", {"a.txt": ["1"], "b.txt._COPYING_": ["2"]}, exit_code=1)
    assert not output.exists()


@pytest.mark.parametrize(
    "command", ["compaction_job", "log_cleaning_job --min-fields 1"]
)
def test_preserves_bom_character_at_start_of_first_line(run, output, command):
    job, *options = command.split()
    run(job, {"a": ["\ufeff\ufeffx"]}, *options)
    output_bytes = b"".join(part.read_bytes() for part in output.rglob("part-*.txt"))
    assert output_bytes == "\ufeffx\n".encode()


def test_existing_output_is_rejected_and_not_modified(run, output):
    write_files(output, {"precious": ["keep"]})
    for job in [
        "word_count_job",
        "flow_sort_job",
        "order_join_folder_job",
        "compaction_job",
    ]:
        run(job, {"a": FLOW_LINES}, exit_code=1)
    assert [path.name for path in output.iterdir()] == ["precious"]


@pytest.mark.parametrize(
    "job", ["word_count_job", "flow_totals_job", "order_join_folder_job"]
)
def test_empty_input_produces_empty_output(run, output, job):
    run(job, {})
    assert read_output_lines(output) == []


def test_invalid_arguments_exit_with_code_one(spark, tmp_path, output):
    assert main(["no_such_job", str(tmp_path), str(output)]) == 1
    assert main(["log_routing_job", str(tmp_path / "in"), str(output)]) == 1
    assert main(["word_count_job", str(tmp_path / "missing"), str(output)]) == 1
    assert not output.exists()


def test_report_reads_archived_files(spark, tmp_path, output):
    files = {
        "2024-04-02/b.log": [FLOW_LINES[0], "", FLOW_LINES[1]],
        "2024-04-01/a.log": ["cut"],
    }
    input_dir = write_files(tmp_path / "input", files)
    assert (
        main(["archive_job", input_dir, f"{tmp_path}/flow_log.parquet", "--dated"]) == 0
    )
    assert main(["report", "flow_records_load", str(tmp_path), str(output)]) == 0
    log_date = dt.date(2024, 4, 2)
    expected = [
        (2, log_date, "13600000001", 100, 900, 1000),
        (4, log_date, "13600000001", 50, 50, 100),
    ]
    assert_same_rows(spark.read.parquet(str(output)), expected)


def test_report_is_written_as_parquet(spark, tables, output):
    assert main(["report", "folder_usage", tables, str(output)]) == 0
    assert (
        spark.read.parquet(str(output)).filter("folder = '/odd'").first().file_count
        == 3
    )
