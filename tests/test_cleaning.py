import math


from flowforest.operators import cleaning, labels
from tests.flow_rows import flow, frame


def dirty_rows():
    return [
        flow(1, "BENIGN"),
        flow(2, "BENIGN", src_ip="10.0.0.2"),  # differs from 1 only in identifiers
        flow(3, "BENIGN", rate=2.5, src_ip=None),  # null only in an identifier
        flow(4, "BENIGN", rate=math.inf),
        flow(5, "BENIGN", rate=-math.inf),
        flow(6, "BENIGN", rate=math.nan),
        flow(7, "BENIGN", rate=None),
        flow(8, "FTP-Patator - Attempted", port=21, rate=4.5),
        flow(9, "FTP-Patator", port=21, rate=4.5),
        flow(10, "PortScan"),  # same features as 1, different label
        flow(11, "PortScan - Attempted", port=99, rate=5.5),  # not an excluded attempt
        flow(12, None, rate=6.5),
        flow(13, "Web Attack - Sql Injection - Attempted", rate=7.5),
        flow(14, "Web Attack � XSS", rate=8.5),
        flow(1, "BENIGN"),  # exact repeat of a delivered record
        flow(15, "BENIGN", dataset="improved"),  # same flow, other edition
    ]


def test_clean_flow_table_keeps_distinct_complete_flows(spark):
    clean = cleaning.clean_flow_table(frame(spark, dirty_rows()))
    got = sorted((r.record_id, r.dataset, r.label, r.flow_bytes_per_s) for r in clean.collect())
    assert got == [
        (1, "original", "BENIGN", 1.5),
        (3, "original", "BENIGN", 2.5),
        (9, "original", "FTP-Patator", 4.5),
        (10, "original", "PortScan", 1.5),
        (11, "original", "PortScan - Attempted", 5.5),
        (13, "original", "Web Attack - Sql Injection - Attempted", 7.5),
        (14, "original", "Web Attack � XSS", 8.5),
        (15, "improved", "BENIGN", 1.5),
    ]
    assert "src_ip" not in clean.columns and "ts" not in clean.columns


def test_cleaning_is_idempotent(spark):
    once = cleaning.clean_flow_table(frame(spark, dirty_rows()))
    twice = cleaning.clean_flow_table(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_infinity_to_null_keeps_nan_and_counts(spark):
    out = cleaning.infinity_to_null(cleaning.drop_identifiers(frame(spark, dirty_rows())))
    rates = {r.record_id: r.flow_bytes_per_s for r in out.collect()}
    assert out.count() == len(dirty_rows())
    assert rates[4] is None and rates[5] is None and math.isnan(rates[6])


def test_quarantine_accounts_for_every_removed_row(spark):
    raw = frame(spark, dirty_rows())
    removed = cleaning.bad_row_quarantine(raw)
    kept = cleaning.clean_flow_table(raw)
    assert removed.count() + kept.count() == raw.count()
    reasons = sorted((r.record_id, r.reason, r.kept_record_id) for r in removed.collect())
    assert reasons == [
        (1, "duplicate", 1),
        (2, "duplicate", 1),
        (4, "incomplete", None),
        (5, "incomplete", None),
        (6, "incomplete", None),
        (7, "incomplete", None),
        (8, "attempted", None),
        (12, "incomplete", None),
    ]


def test_quarantine_finds_copies_of_frequent_and_of_rare_flows(spark, monkeypatch):
    """One flow makes up half of the rows; it is broadcast, the pairs are shuffled."""
    monkeypatch.setattr(cleaning, "HEAVY_FLOWS", 3)
    rows = [flow(i, "BENIGN", src_ip=None) for i in range(100, 140)]
    rows += [flow(i, "DDoS", port=i // 2) for i in range(40)]
    removed = cleaning.bad_row_quarantine(frame(spark, rows).repartition(5))
    got = sorted((r.record_id, r.reason, r.kept_record_id) for r in removed.collect())
    pairs = [(i, "duplicate", i - 1) for i in range(1, 40, 2)]
    assert got == pairs + [(i, "duplicate", 100) for i in range(101, 140)]


def test_codes_follow_code_point_order_per_edition(spark):
    clean = cleaning.clean_flow_table(frame(spark, dirty_rows()))
    enc = labels.encode_labels(clean)
    codes = {(r.dataset, r.label): r.GT for r in enc.select("dataset", "label", "GT").distinct().collect()}
    assert codes[("improved", "BENIGN")] == 0
    ordered = sorted(lab for ds, lab in codes if ds == "original")
    assert [codes[("original", lab)] for lab in ordered] == list(range(len(ordered)))
    # U+FFFD sorts after every ASCII character.
    assert codes[("original", "Web Attack � XSS")] == len(ordered) - 1


def test_codes_by_name_is_null_for_absent_labels(spark):
    clean = cleaning.clean_flow_table(frame(spark, dirty_rows()))
    out = labels.codes_by_name(labels.label_dictionary(clean), ["PortScan", "SSH-Patator"])
    got = sorted((r.dataset, r.class_name, r.GT) for r in out.collect())
    assert ("improved", "PortScan", None) in got and ("original", "SSH-Patator", None) in got
    assert ("original", "PortScan", 2) in got


def test_large_dictionaries_fall_back_to_a_join(spark):
    clean = cleaning.clean_flow_table(frame(spark, dirty_rows()))
    inline = labels.encode_labels(clean)
    joined = labels.encode_labels(clean, max_inline=1)
    assert sorted(inline.collect()) == sorted(joined.collect())
