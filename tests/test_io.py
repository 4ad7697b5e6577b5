import math

from pyspark.sql import functions as F

from paylens.sources import files
from paylens.sources.messages import decode_messages, encode_messages
from paylens.sources.schemas import MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from tests.rows import messages, multiset, transactions, tx_row

# Made-up rows covering what a lossless round trip must keep.
ODD_ROWS = [
    tx_row("T1", None, 10.0),
    tx_row("T2", "", 11.0),
    tx_row("T3", "  padded  ", 12.5),
    tx_row("T4", "\ttab", None),
    tx_row("T5", "Nguyễn Văn Ẩn", math.nan),
    tx_row("T6", "x" * 400, math.inf),
    tx_row("T7", "C7", -2.25, status=None, t=None, u=None),
    tx_row(None, "C8", 0.0, status="success "),
]


def test_csv_round_trip_keeps_nulls_empties_padding_and_specials(spark, scratch):
    df = transactions(spark, ODD_ROWS)
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", TRANSACTION_SCHEMA)
    assert back.schema == TRANSACTION_SCHEMA
    got = {r.transaction_id: r for r in back.collect()}
    assert got["T1"].customer_id is None and got["T2"].customer_id == ""
    assert got["T3"].customer_id == "  padded  " and got["T4"].customer_id == "\ttab"
    assert math.isnan(got["T5"].amount) and got["T6"].amount == math.inf and got["T4"].amount is None
    assert multiset(back.filter(~F.isnan("amount") | F.col("amount").isNull())) == \
        multiset(df.filter(~F.isnan("amount") | F.col("amount").isNull()))


def test_csv_binds_by_position_and_nulls_unparsable_fields(spark, scratch):
    path = f"{scratch}/raw.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("order_id,customer,amt,st,when,upd,day\n")
        f.write("O1,C1,abc,SUCCESS,not a time,2025-01-01 00:00:00,2025-01-01\n")
    row = files.read_csv(spark, path, TRANSACTION_SCHEMA).first()
    assert row.transaction_id == "O1" and row.amount is None and row.transaction_time is None
    assert row.updated_at is not None


def test_parquet_replace_leaves_one_copy(spark, scratch):
    df = transactions(spark, ODD_ROWS)
    files.write_parquet(df, f"{scratch}/p")
    files.write_parquet(df, f"{scratch}/p")
    back = files.read_parquet(spark, f"{scratch}/p")
    assert back.schema == TRANSACTION_SCHEMA and back.count() == len(ODD_ROWS)


def test_partitioned_write_sends_null_and_empty_to_the_default_folder(spark, scratch):
    df = spark.createDataFrame([("a", "Hue"), ("b", ""), ("c", None), ("d", "HUE"), ("e", "Hue ")],
                               "id string, province string")
    files.write_parquet(df, f"{scratch}/by", partition_by=["province"])
    back = {r.id: r.province for r in spark.read.schema("id string, province string").parquet(f"{scratch}/by").collect()}
    assert back == {"a": "Hue", "b": None, "c": None, "d": "HUE", "e": "Hue "}


def test_encode_then_decode_gives_the_row_back(spark):
    df = transactions(spark, ODD_ROWS)
    encoded = encode_messages(df)
    assert encoded.columns == ["key", "value"]
    landed = encoded.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                            F.monotonically_increasing_id().alias("offset"),
                            F.current_timestamp().alias("timestamp"))
    decoded = decode_messages(spark.createDataFrame(landed.collect(), MESSAGE_SCHEMA))
    back = decoded.select(*TRANSACTION_SCHEMA.fieldNames())
    finite = df.withColumn("amount", F.when(~F.isnan("amount") & (F.abs("amount") != math.inf), F.col("amount")))
    assert multiset(back) == multiset(finite)
    keys = {r.kafka_key for r in decoded.collect()}
    assert None in keys and "T1" in keys


def test_encode_writes_nulls_as_json_null(spark):
    value = encode_messages(transactions(spark, [tx_row("", None, math.nan)])).first()
    assert value.key is None
    text = bytes(value.value).decode()
    assert '"customer_id":null' in text and '"amount":null' in text


def test_decode_edge_cases(spark):
    # made-up broker messages, some deliberately malformed
    rows = [
        ("T1", '{"transaction_id":"T1","customer_id":"C1","amount":"123.45","status":"SUCCESS",'
               '"transaction_time":"2025-01-02T03:04:05Z","updated_at":"02/01/2025 03:04","channel":"app"}', 0, 1,
         "2025-01-02 03:05:00"),
        ("T2", '{"transaction_id":"T2","customer_id":"C2","amount":12', 0, 2, "2025-01-02 03:05:01"),
        (None, None, 1, 3, "2025-01-02 03:05:02"),
        ("T4", '["not","an","object"]', 1, 4, "2025-01-02 03:05:03"),
        ("T5", '{"transaction_id":"T5","amount":7,"transaction_time":"2025-01-02 03:04:05"}', 2, 5,
         "2025-01-02 03:05:04"),
    ]
    got = {r.kafka_offset: r for r in decode_messages(messages(spark, rows)).collect()}
    assert got[1].amount is None and got[1].status == "SUCCESS" and got[1].updated_at is None
    assert got[1].transaction_time.strftime("%Y-%m-%d %H:%M:%S") == "2025-01-02 03:04:05"
    for bad in (2, 3, 4):
        assert got[bad].transaction_id is None and got[bad].amount is None
    assert got[5].amount == 7.0 and got[5].customer_id is None
    assert got[3].kafka_key is None and got[4].kafka_topic == "payments.test"
