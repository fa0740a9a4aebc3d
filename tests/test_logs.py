"""The month log tree on disk: scan, line numbers, compaction and incremental runs."""

import gzip
import json
import os

import pytest

from basketrank.sources import logs as L


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture()
def tree(scratch_dir):
    # A made-up log tree: CRLF, no final newline, gzip, hidden files, another month.
    root = os.path.join(scratch_dir, "root")
    _write(root, "Logs/v1/2018/01/01/a.log", b"a1\r\na2\r\n")
    _write(root, "Logs/v1/2018/01/02/h/b.txt", b"b1\nb2")
    _write(root, "Logs/v1/2018/01/03/c.log.gz", gzip.compress(b"c1\n\nc3\n"))
    _write(root, "Logs/v1/2018/01/top.log", "t1 Malmö\n".encode())
    _write(root, "Logs/v1/2018/01/02/_SUCCESS", b"hidden\n")
    _write(root, "Logs/v1/2018/01/02/.part.log", b"hidden\n")
    _write(root, "Logs/v1/2018/02/01/z.log", b"other month\n")
    return root


EXPECTED = [
    ("Logs/v1/2018/01/01/a.log", 1, "a1"), ("Logs/v1/2018/01/01/a.log", 2, "a2"),
    ("Logs/v1/2018/01/02/h/b.txt", 1, "b1"), ("Logs/v1/2018/01/02/h/b.txt", 2, "b2"),
    ("Logs/v1/2018/01/03/c.log.gz", 1, "c1"), ("Logs/v1/2018/01/03/c.log.gz", 2, ""),
    ("Logs/v1/2018/01/03/c.log.gz", 3, "c3"), ("Logs/v1/2018/01/top.log", 1, "t1 Malmö"),
]


def test_scan_reads_month_at_any_depth(spark, tree):
    rows = sorted(tuple(r) for r in L.scan_month_logs(spark, tree, "1801").collect())
    assert rows == EXPECTED


def test_missing_month_fails_clearly(spark, tree):
    with pytest.raises(L.MissingMonthError):
        L.scan_month_logs(spark, tree, "1803")


def test_line_numbers_survive_split_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "big")
    body = "".join(f"line {i:06d}\n" for i in range(1, 20001)).encode()
    _write(root, "Logs/v1/2020/05/big.log", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = L.scan_month_logs(spark, root, "2005")
        assert df.rdd.getNumPartitions() > 5
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r.line == f"line {r.line_no:06d}" for r in rows)


def test_compaction_keeps_file_then_line_order(spark, tree, scratch_dir):
    lines = L.scan_month_logs(spark, tree, "1801")
    out = os.path.join(scratch_dir, "1801.log")
    L.compact_month_logs(lines, out, single_file=True)
    [version] = os.listdir(out)
    parts = [f for f in os.listdir(os.path.join(out, version)) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, version, parts[0]), encoding="utf-8") as fh:
        text = fh.read()
    assert text == "".join(e[2] + "\n" for e in EXPECTED)
    positions = sorted(tuple(r) for r in L.month_log_positions(spark, out).collect())
    assert positions == [(i + 1, e[2]) for i, e in enumerate(EXPECTED)]


def test_table_selection_matches_disk_scan(spark, tree):
    rows = [(p, n, l + ("\r" if p.endswith(".txt") else "")) for p, n, l in EXPECTED]
    rows += [("Logs/v1/2018/01/02/_SUCCESS", 1, "hidden"), ("Logs/v1/2018/02/01/z.log", 1, "x"),
             ("Logs/v1/2018/01/.tmp/q.log", 1, "hidden")]
    table = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    assert sorted(tuple(r) for r in L.select_month_lines(table, "1801").collect()) == EXPECTED


def test_incremental_compaction_takes_each_file_once(spark, scratch_dir):
    root = os.path.join(scratch_dir, "inc")
    first = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y")], "file_path string, "
                                  "line_no bigint, line string")
    second = first.union(spark.createDataFrame([("b", 1, "z")], first.schema))
    L.compact_new_files(first, root)
    L.stage_new_files(second, root)  # a run that stops before it commits
    assert sorted(tuple(r) for r in L.read_compacted_log(spark, root).collect()) == \
        [("a", 1, "x"), ("a", 2, "y")]
    L.compact_new_files(second, root)
    L.compact_new_files(second, root)
    assert sorted(tuple(r) for r in L.read_compacted_log(spark, root).collect()) == \
        [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")]


def test_missing_month_in_line_table_fails_clearly(spark):
    from basketrank.plans.log_jobs import month_lines
    from table_checks import sf_dir
    with pytest.raises(L.MissingMonthError):
        month_lines(spark, sf_dir("sf0.001"), "2407")


def test_command_line_stages(spark, scratch_dir):
    from basketrank.__main__ import main
    root = os.path.join(scratch_dir, "cli")
    # A made-up month of order events in two files.
    events = [json.dumps({"eventId": str(i), "baseConsumer": {"consumerId": i % 4},
                          "productId": 10 + i % 3,
                          "eventDateBlock": {"weekDay": 1 + i % 2, "timeOfDay": "NIGHT"},
                          "organizationId": 1}) for i in range(40)]
    _write(root, "Logs/v1/2024/01/01/a.log", ("\n".join(events[:25]) + "\n").encode())
    _write(root, "Logs/v1/2024/01/02/b.log", ("\n".join(events[25:]) + "\nnull\n").encode())
    assert main(["concat", "2401", root]) == 0
    assert main(["parse", "2401", root]) == 0
    rated = spark.read.json(os.path.join(root, "2401ratings", "ratings"))
    assert rated.count() == 40
    assert spark.read.parquet(os.path.join(root, "2401ratings", "quarantine")).count() == 1
    assert main(["model", "2401ratings", root]) == 0
    published = os.listdir(os.path.join(root, "published", "recommendationDB"))
    assert sorted(published) == ["userGeneralRecommendations", "userOrganizationRecommendations",
                                 "userTimeOfDayRecommendations", "userWeekDayRecommendations"]


def test_month_log_reads_back_in_written_order(spark, tree, scratch_dir):
    lines = L.scan_month_logs(spark, tree, "1801").repartition(4)
    out = os.path.join(scratch_dir, "parts.log")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        L.compact_month_logs(lines, out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    back = L.read_month_log(spark, out).collect()
    ordered = [r.line for r in sorted(back, key=lambda r: (r.file_path, r.line_no))]
    assert ordered == [e[2] for e in EXPECTED]


def test_positions_run_over_split_parts(spark, scratch_dir):
    lines = spark.range(5000).selectExpr("'f' AS file_path", "id AS line_no", "concat('line\r', id) AS line")
    L.compact_month_logs(lines, f"{scratch_dir}/log")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = L.month_log_positions(spark, f"{scratch_dir}/log").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, found)) == [(i + 1, f"line\r{i}") for i in range(5000)]
