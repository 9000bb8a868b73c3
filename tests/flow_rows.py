"""Small flow-record frames built inside tests; every flow, address and label here is made up for the tests."""

import datetime as dt

from pyspark.sql import types as T

from flowforest.schema import FEATURES

INT_FEATURES = {"src_port", "dst_port", "protocol", "total_fwd_packets", "total_bwd_packets", "syn_flag_count",
                "psh_flag_count", "ack_flag_count", "init_win_bytes_forward", "init_win_bytes_backward"}
LONG_FEATURES = {"flow_duration", "fwd_header_length", "bwd_header_length"}


def flow_schema() -> T.StructType:
    fields = [T.StructField("record_id", T.LongType()), T.StructField("dataset", T.StringType()),
              T.StructField("flow_id", T.StringType()), T.StructField("src_ip", T.StringType())]
    for f in FEATURES:
        kind = T.IntegerType() if f in INT_FEATURES else T.LongType() if f in LONG_FEATURES else T.DoubleType()
        fields.append(T.StructField(f, kind))
    fields += [T.StructField("dst_ip", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
               T.StructField("ingested_at", T.TimestampNTZType()), T.StructField("label", T.StringType())]
    return T.StructType(fields)


def flow(record_id, label, dataset="original", rate=1.5, port=80, src_ip="10.0.0.1", ts_hour=10, late_hours=0):
    values = {f: (0.0 if f not in INT_FEATURES | LONG_FEATURES else 0) for f in FEATURES}
    values["dst_port"] = port
    values["flow_bytes_per_s"] = rate
    ts = dt.datetime(2026, 7, 6, ts_hour, 0, 0)
    row = {"record_id": record_id, "dataset": dataset, "flow_id": f"f{record_id}", "src_ip": src_ip,
           "dst_ip": "10.40.1.50", "ts": ts, "ingested_at": ts + dt.timedelta(hours=late_hours, seconds=5),
           "label": label, **values}
    return row


def frame(spark, rows):
    schema = flow_schema()
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
