"""Raw export lines: scanning by header name, header checks and exact CSV round trips."""

import math
import os

from flowforest.plans import csv_jobs
from flowforest.schema import CSV_COLUMNS
from flowforest.sources import csv_lines

# Made-up export files for the test: padded names, a repeated column, a missing
# identifier block, reordered columns, lower-case 'inf', a repeated header line
# and a truncated line.
HEADER_A = "Flow ID, Src IP, Dst Port,Flow Bytes/s, Fwd Header Length, Fwd Header Length, Label"
HEADER_B = "Flow Bytes/s, Label, Dst Port"
FILES = {
    "exports/original/a.csv": [
        HEADER_A,
        "f1,10.0.0.1,80,1.5,20,99,BENIGN",
        "f2,10.0.0.2,80,Infinity,20,99,BENIGN",
        HEADER_A,
        "f3,10.0.0.3,443,-inf,20,99,BENIGN",
        "f4,10.0.0.4,21",
        "f5,10.0.0.5,21,NaN,20,99,FTP-Patator - Attempted",
        "f6,,22,,20,99, SSH-Patator ",
    ],
    "exports/improved/b.csv": [
        HEADER_B,
        "2.5,PortScan,8080",
        "INF,Web Attack � XSS,80",
    ],
}


def lines_frame(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_scan_matches_columns_by_name(spark):
    rows, malformed = csv_lines.scan_lines(lines_frame(spark))
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert len(got) == 7
    a2 = got[("exports/original/a.csv", 2)]
    assert (a2.Flow_ID, a2.Dst_Port, a2.Flow_Bytes_s, a2.Fwd_Header_Length, a2.Label) == ("f1", 80, 1.5, 20, "BENIGN")
    assert a2.Protocol is None and a2.Timestamp is None
    assert got[("exports/original/a.csv", 3)].Flow_Bytes_s == math.inf
    assert got[("exports/original/a.csv", 5)].Flow_Bytes_s == -math.inf
    assert math.isnan(got[("exports/original/a.csv", 7)].Flow_Bytes_s)
    a8 = got[("exports/original/a.csv", 8)]
    assert a8.Src_IP is None and a8.Flow_Bytes_s is None and a8.Label == " SSH-Patator "
    b2 = got[("exports/improved/b.csv", 2)]
    assert (b2.Flow_Bytes_s, b2.Label, b2.Dst_Port) == (2.5, "PortScan", 8080)
    assert got[("exports/improved/b.csv", 3)].Flow_Bytes_s == math.inf
    assert [(r.file_name, r.line_no) for r in malformed.collect()] == [("exports/original/a.csv", 6)]


def test_header_check(spark):
    got = {r.file_name: r for r in csv_lines.header_check(lines_frame(spark)).collect()}
    a, b = got["exports/original/a.csv"], got["exports/improved/b.csv"]
    assert (a.n_columns, a.padded_names, a.repeated_names, a.header_repeats, a.malformed_lines) == (
        7, 5, ["Fwd Header Length"], 1, 1)
    assert a.has_identifiers is False and a.canonical_order is True
    assert b.canonical_order is False and b.padded_names == 2 and b.repeated_names == []
    assert "Timestamp" in a.missing_columns and "Flow_ID" in b.missing_columns
    assert a.missing_columns == sorted(a.missing_columns)


def test_trimmed_names(spark):
    rows = csv_lines.trim_column_names(lines_frame(spark)).collect()
    names = [r.name for r in sorted(rows, key=lambda r: (r.file_name, r.position)) if r.file_name.endswith("a.csv")]
    assert names == ["Flow ID", "Src IP", "Dst Port", "Flow Bytes/s", "Fwd Header Length", "Fwd Header Length",
                     "Label"]
    assert all(r.name == r.name.strip() for r in rows)


def full_export(spark):
    names = [n.replace("_", " ") for n, _ in CSV_COLUMNS]
    values = {n: "1" for n, _ in CSV_COLUMNS}
    values.update(Flow_ID="f", Src_IP="10.0.0.1", Dst_IP="10.0.0.2", Timestamp="06/07/2026 10:00:00")

    def line(**kw):
        v = dict(values, **kw)
        return ",".join(v[n] for n, _ in CSV_COLUMNS)

    lines = [", ".join(names), line(Label="BENIGN"), line(Label="BENIGN", Flow_ID="g"), line(Label="Bot"),
             line(Label="Bot - Attempted"), line(Label="DDoS", Flow_Bytes_s="inf"), line(Label="PortScan")]
    rows = [("exports/original/full.csv", i + 1, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def write_files(folder, files, line_break="\n"):
    import os

    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(line_break.join(lines) + line_break)


def test_export_folder_reads_as_numbered_lines(spark, scratch):
    from flowforest.sources.export_files import read_export_lines

    write_files(scratch, FILES)
    got = sorted(tuple(r) for r in read_export_lines(spark, scratch).collect())
    want = sorted(tuple(r) for r in lines_frame(spark).collect())
    assert got == want


def test_line_numbers_are_exact_across_file_blocks(spark, scratch):
    from flowforest.sources.export_files import read_export_lines

    many = {"exports/original/big.csv": [HEADER_A] + [f"f{i},10.0.0.{i % 250},80,{i}.5,20,99,BENIGN"
                                                       for i in range(2000)]}
    write_files(scratch, many, "\r\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_export_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 5
        got = {r.line_no: r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 2001 and got[1] == HEADER_A
    assert all(got[i + 2] == f"f{i},10.0.0.{i % 250},80,{i}.5,20,99,BENIGN" for i in range(2000))


def test_preprocessing_a_folder_equals_preprocessing_its_lines(spark, data_root, scratch):
    import os

    from tests.conftest import as_rows

    lines = spark.read.parquet(f"{data_root}/sf0.001/flow_csv_lines.parquet")
    files = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    write_files(os.path.join(scratch, "raw"), files)
    from_folder = csv_jobs.preprocess_folder(spark, os.path.join(scratch, "raw"), os.path.join(scratch, "a"))
    from_lines = csv_jobs.preprocess_exports(lines, os.path.join(scratch, "b"))
    assert as_rows(from_folder.collect(), from_lines.columns) == as_rows(from_lines.collect(), from_lines.columns)
