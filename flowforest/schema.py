"""Column names and fixed values of the flow tables.

The flow tables hold one row per network flow: identifiers, 22 numeric
features and a traffic-class label. Everything here is a plain constant so
that operators can take these names as defaults and callers can override them.
"""

from __future__ import annotations

# The 22 flow features, in the column order of the flow record table.
FEATURES = [
    "src_port",
    "dst_port",
    "protocol",
    "flow_duration",
    "total_fwd_packets",
    "total_bwd_packets",
    "total_length_fwd_packets",
    "total_length_bwd_packets",
    "fwd_packet_length_max",
    "bwd_packet_length_mean",
    "flow_bytes_per_s",
    "flow_packets_per_s",
    "flow_iat_mean",
    "fwd_header_length",
    "bwd_header_length",
    "syn_flag_count",
    "psh_flag_count",
    "ack_flag_count",
    "init_win_bytes_forward",
    "init_win_bytes_backward",
    "active_mean",
    "idle_mean",
]

# Columns that identify hosts, flows or arrival times; a model must not see them.
IDENTIFIER_COLUMNS = ["flow_id", "src_ip", "dst_ip", "ts", "ingested_at"]

ID_COL = "record_id"
DATASET_COL = "dataset"
LABEL_COL = "label"
CODE_COL = "GT"
PREDICTION_COL = "prediction"
PROBABILITY_COL = "probability"

# Attack classes whose failed attempts ('<class> - Attempted') are removed in cleaning.
ATTEMPTED_CLASSES = [
    "Bot",
    "DoS GoldenEye",
    "DoS Hulk",
    "DoS Slowhttptest",
    "DoS slowloris",
    "FTP-Patator",
    "Infiltration",
    "SSH-Patator",
    "Web Attack - Brute Force",
    "Web Attack - XSS",
]
ATTEMPTED_SUFFIX = " - Attempted"

# Class codes held out in the novel-attack experiment: port scan, SSH and FTP brute force.
HOLDOUT_CODES = (10, 11, 7)
HOLDOUT_KEYWORD = "pbp"

# Split defaults: train share and seed of the reproducible hash split.
TRAIN_RATIO = 0.75
SPLIT_SEED = 2024

# Columns of the typed table read from raw CSV exports, with their Spark types.
CSV_COLUMNS = [
    ("Flow_ID", "string"),
    ("Src_IP", "string"),
    ("Src_Port", "bigint"),
    ("Dst_IP", "string"),
    ("Dst_Port", "bigint"),
    ("Protocol", "bigint"),
    ("Timestamp", "string"),
    ("Flow_Duration", "bigint"),
    ("Total_Fwd_Packets", "bigint"),
    ("Total_Backward_Packets", "bigint"),
    ("Total_Length_of_Fwd_Packets", "double"),
    ("Total_Length_of_Bwd_Packets", "double"),
    ("Fwd_Packet_Length_Max", "double"),
    ("Bwd_Packet_Length_Mean", "double"),
    ("Flow_Bytes_s", "double"),
    ("Flow_Packets_s", "double"),
    ("Flow_IAT_Mean", "double"),
    ("Fwd_Header_Length", "bigint"),
    ("Bwd_Header_Length", "bigint"),
    ("SYN_Flag_Count", "bigint"),
    ("PSH_Flag_Count", "bigint"),
    ("ACK_Flag_Count", "bigint"),
    ("Init_Win_bytes_forward", "bigint"),
    ("Init_Win_bytes_backward", "bigint"),
    ("Active_Mean", "double"),
    ("Idle_Mean", "double"),
    ("Label", "string"),
]

# Identifier columns of raw CSV exports (header spelling and typed-column name).
CSV_IDENTIFIER_HEADERS = ["Flow ID", "Src IP", "Dst IP", "Timestamp"]
CSV_IDENTIFIER_COLUMNS = ["Flow_ID", "Src_IP", "Dst_IP", "Timestamp"]
CSV_LABEL_COL = "Label"

# Exported files of one edition lie under '<prefix><dataset>/'.
EXPORT_PREFIX = "exports/"
