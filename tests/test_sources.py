import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dunlin import plans
from dunlin.errors import InputError
from dunlin.functions.csv_text import BYTE_ORDER_MARK, RAW_NULL_TOKENS
from dunlin.session import create_small_dataframe
from dunlin.sources import csv_files, deliveries
from dunlin.sources.batch_store import DELETED_COLUMN, BatchStore, StoredTable
from dunlin.sources.inputs import (
    FILE_NAME_SETTING_PREFIX,
    fingerprint_tables,
    read_table,
)
from dunlin.sources.storage import Location, get_shared_folder
from tests.messy import generate_messy_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    ts,
    override_spark_conf,
    get_file_mtimes,
    frame,
    run_sql_specification,
    write_tables,
)

BALANCES = StoredTable("balances", key=("lead",))
NOTES = StoredTable("notes")


@pytest.mark.parametrize(
    "table",
    [
        "messages",
        "placed_calls",
        "callbacks",
        "field_visits",
        "leads",
        "train_examples",
    ],
)
def test_csv_round_trip_preserves_rows(spark, messy_dir, tmp_path, table):
    original_df = read_table(spark, messy_dir, table)
    csv_files.write_csv(original_df.repartition(3), f"{tmp_path}/{table}.csv")
    assert_same_rows(read_table(spark, str(tmp_path), table), original_df)


@pytest.mark.parametrize("breaks", [[], ["\n", "\r", "\r\n", "\n\n"]])
def test_csv_round_trip_preserves_arbitrary_text_across_file_splits(
    spark, tmp_path, breaks
):
    rng, tokens = random.Random(0), [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "#",
        "é",
        "lead_code,status",
        *breaks,
    ]
    texts = [
        None,
        *RAW_NULL_TOKENS,
        *("".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(1500)),
    ]
    rows = [
        ("lead_code", "status"),
        ("long", "".join(tokens) * 400),
        (None, None),
        *zip(texts, reversed(texts)),
    ]
    original_df = frame(spark, "sms_receipts", rows)
    csv_files.write_csv(original_df.coalesce(1), f"{tmp_path}/sms_receipts.csv")
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert_same_rows(read_table(spark, str(tmp_path), "sms_receipts"), original_df)


@pytest.mark.parametrize("with_breaks", ["", "sms_receipts"])
@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ('L10,"DELIV', "broken quotes"),
        ("L10", "not 2 fields"),
        ("L10,a,b", "not 2 fields"),
    ],
)
def test_malformed_csv_line_raises_with_file_name(
    spark, tmp_path, with_breaks, line, problem
):
    # Inject a deliberately malformed line.
    lines = [
        "lead_code,status",
        *(line if i == 10 else f"L{i},DELIVERED" for i in range(1000)),
    ]
    (tmp_path / "sms_receipts.csv").write_text("\n".join(lines))
    multiline_conf = override_spark_conf(
        spark, {csv_files.LINE_BREAKS_SETTING: with_breaks}
    )
    with multiline_conf, pytest.raises(
        Exception, match=f"sms_receipts.csv has {problem}: L10"
    ):
        plans.sms_delivery(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("with_breaks", ["", "sms_receipts"])
def test_mismatched_csv_headers_raise(spark, tmp_path, with_breaks):
    (tmp_path / "sms_receipts.csv").mkdir()
    (tmp_path / "sms_receipts.csv/a.csv").write_text("lead_code,status\nL1,DELIVERED\n")
    (tmp_path / "sms_receipts.csv/b.csv").write_text("status,lead_code\nFAILED,L2\n")
    with override_spark_conf(
        spark, {csv_files.LINE_BREAKS_SETTING: with_breaks}
    ), pytest.raises(Exception, match="b.csv"):
        plans.sms_delivery(spark, str(tmp_path)).collect()


def test_csv_null_tokens_are_configurable(spark, tmp_path):
    (tmp_path / "sms_receipts.csv").write_text("lead_code,status\nNA,?\n")
    with override_spark_conf(spark, {csv_files.MISSING_VALUES_SETTING: ",?"}):
        assert tuple(read_table(spark, str(tmp_path), "sms_receipts").first()) == (
            "NA",
            None,
        )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    header = f"{BYTE_ORDER_MARK} TARGET ,extra.column,suggested_action, lead_code,id"
    (tmp_path / "labelled.csv").write_text(f"{header}\r\n0.5,x,NA, L1 ,7\r\n,x,,,\r\n")
    with override_spark_conf(
        spark, {FILE_NAME_SETTING_PREFIX + "train_examples": "labelled.csv"}
    ):
        rows = read_table(spark, str(tmp_path), "train_examples").collect()
    assert [tuple(row) for row in rows] == [
        (7, " L1 ", None, 0.5),
        (None, None, None, None),
    ]


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        " id ,amount,name,seen\n1,2,3,NA\n2,2.5,x,2025-01-01 10:00:00\n"
    )
    actual = csv_files.read_csv(spark, f"{tmp_path}/any.csv")
    assert actual.dtypes == [
        ("id", "bigint"),
        ("amount", "double"),
        ("name", "string"),
        ("seen", "timestamp_ntz"),
    ]


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path):
    (tmp_path / "sms_receipts.csv").write_text(
        "lead_code,status\n" + 'L1,"DELIVERED"\n' * 2000
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        receipts = read_table(spark, str(tmp_path), "sms_receipts")
        assert receipts.rdd.getNumPartitions() > 4
        assert receipts.filter("status = 'DELIVERED'").count() == 2000


def test_missing_csv_column_raises(spark, tmp_path):
    (tmp_path / "messages.csv").write_text("lead_code,status\nL1,READ\n")
    with pytest.raises(InputError, match="sent_at"):
        read_table(spark, str(tmp_path), "messages")


@pytest.mark.parametrize(
    "time", ["2025-02-30 10:00:00", "2025", "2025-01-01 1", "2025-01-01T10:00:00Z"]
)
def test_invalid_truncated_or_zoned_timestamp_raises(spark, tmp_path, time):
    # The timestamps are synthetic test data.
    (tmp_path / "messages.csv").write_text(
        f"lead_code,status,sent_at\n,READ,{time}\nL1,READ,\n"
    )
    with pytest.raises(
        Exception,
        match=f"messages.csv has unreadable timestamp_ntz in column sent_at: {time}",
    ):
        plans.message_funnel(spark, str(tmp_path)).collect()


def test_offset_timestamps_are_converted_to_configured_time_zone(spark, tmp_path):
    timestamps = [
        "2025-01-01T10:00:00+05:30",
        "2025-01-01T10:00:00.000001Z",
        "2025-01-01 10:00:00",
    ]
    (tmp_path / "messages.csv").write_text(
        "lead_code,status,sent_at\n"
        + "".join(f"L,READ,{sent_at}\n" for sent_at in timestamps)
    )
    with override_spark_conf(spark, {csv_files.TIME_ZONE_SETTING: "Asia/Kolkata"}):
        actual = [
            row.sent_at
            for row in read_table(spark, str(tmp_path), "messages").collect()
        ]
    assert actual == [
        ts("2025-01-01 10:00"),
        ts("2025-01-01 15:30:00.000001"),
        ts("2025-01-01 10:00"),
    ]


def test_parquet_inputs_must_match_declared_schema(spark, tmp_path):
    create_small_dataframe(
        spark, [(1, "x")], "lead_code int, status string"
    ).write.parquet(f"{tmp_path}/sms_receipts.parquet")
    create_small_dataframe(spark, [("L1",)], "lead_code string").write.parquet(
        f"{tmp_path}/messages.parquet"
    )
    expected_errors = {
        "sms_receipts": "lead_code is int",
        "messages": "sent_at, status",
        "leads": "holds no",
    }
    for table, expected_error in expected_errors.items():
        with pytest.raises(InputError, match=expected_error):
            read_table(spark, str(tmp_path), table)


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    append_parquet_file(tmp_path, "sms_receipts", [("L1", "DELIVERED")])
    fingerprint_before = fingerprint_tables(spark, str(tmp_path), ["sms_receipts"])
    assert (
        fingerprint_tables(spark, str(tmp_path), ["sms_receipts"]) == fingerprint_before
    )
    append_parquet_file(tmp_path, "sms_receipts", [("L1", "DELIVERED")])
    assert (
        fingerprint_tables(spark, str(tmp_path), ["sms_receipts"]) != fingerprint_before
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_store_upserts_deletes_and_appends(spark, tmp_path):
    store = BatchStore(Location(spark, str(tmp_path)))
    assert store.read(BALANCES) is None
    expected = {}
    batches = [
        [("a", 1), ("b", 2), (None, 3)],
        [("a", None), (None, 4)],
        [("c", 5)],
        [("a", 6), ("b", None)],
    ]
    for batch_index, batch in enumerate(batches):
        batch_df = create_small_dataframe(spark, batch, "lead string, amount int")
        store.commit(
            {
                BALANCES: batch_df.withColumn(DELETED_COLUMN, F.col("amount").isNull()),
                NOTES: batch_df,
            }
        )
        expected = {
            lead: amount
            for lead, amount in (expected | dict(batch)).items()
            if amount is not None
        }
        assert dict(store.read(BALANCES).collect()) == expected
        assert (
            dict(spark.read.parquet(f"{tmp_path}/balances").drop("part").collect())
            == expected
        )
        assert store.read(NOTES).count() == sum(map(len, batches[: batch_index + 1]))

    keys_df = create_small_dataframe(spark, [("c",), (None,), ("b",)], "lead string")
    assert dict(store.read(BALANCES, matching=keys_df).collect()) == {"c": 5, None: 4}


def test_small_batch_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    store = BatchStore(Location(spark, str(tmp_path)))
    store.commit(
        {
            BALANCES: create_small_dataframe(
                spark, [(f"L{n}", n) for n in range(200)], "lead string, amount int"
            )
        }
    )
    mtimes_before = get_file_mtimes(tmp_path / "balances")
    update_df = create_small_dataframe(spark, [("L7", -1)], "lead string, amount int")
    assert len(store.read(BALANCES).inputFiles()) == 8
    assert (
        len(store.read(BALANCES, matching=update_df.select("lead")).inputFiles()) == 1
    )
    store.commit({BALANCES: update_df})
    assert (
        len(
            {
                path.parent
                for path, _ in mtimes_before.items()
                ^ get_file_mtimes(tmp_path / "balances").items()
            }
        )
        == 1
    )
    assert dict(store.read(BALANCES).collect()) == {f"L{n}": n for n in range(200)} | {
        "L7": -1
    }


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = BatchStore(Location(spark, str(tmp_path)))
    batch_df = create_small_dataframe(spark, [("a", 1)], "lead string, amount int")
    store.commit({BALANCES: batch_df, NOTES: batch_df})
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            {
                NOTES: batch_df,
                BALANCES: batch_df.withColumn(
                    "amount", F.raise_error("disk full").cast("int")
                ),
            }
        )
    assert (store.batches(), store.read(NOTES).count()) == (1, 1)
    store.commit({BALANCES: batch_df, NOTES: batch_df})
    assert store.read(NOTES).count() == 2


def test_log_file_ingestion_is_idempotent(spark, tmp_path):
    files = generate_messy_tables()["log_files"]
    data_dir = write_tables(tmp_path / "in", {"log_files": files[:9]})
    output_dir = str(tmp_path / "out")
    plans.ingest_log_files(spark, data_dir, output_dir)
    append_parquet_file(data_dir, "log_files", files[6:])
    plans.ingest_log_files(spark, data_dir, output_dir)
    assert_same_rows(
        plans.ingest_log_files(spark, data_dir, output_dir),
        run_sql_specification(data_dir, "ingest_log_files"),
    )

    store = BatchStore(Location(spark, output_dir) / "deliveries")
    calls = (
        store.read(deliveries.FEED_TABLES["placed_calls"])
        .drop("file_id")
        .orderBy("line_no")
    )
    assert calls.columns == [
        "line_no",
        "lead_code",
        "start_time",
        "disposition",
        "duration",
    ]
    assert [tuple(row) for row in calls.collect()] == [
        (2, "L7", ts("2025-04-02 09:00"), "ANSWERED", 1e7),
        (3, "L7", None, "BUSY", 0.0),
        (4, "other", ts("2025-01-01 09:00"), None, -4.0),
    ]
    rejected = (
        store.read(deliveries.QUARANTINE)
        .filter("feed = 'sms_receipts'")
        .orderBy("line_no")
        .collect()
    )
    assert [row.raw_text for row in rejected] == [
        " ",
        "L4",
        "L4,a,b",
        'L4,"cut',
        'L4,a"b',
        'L4,"a"b',
    ]
    assert {row.reason for row in rejected} == {"shape"}


def test_validation_counts_duplicate_leads_without_join_fanout(spark, tmp_path):
    tables = generate_messy_tables()
    data_dir = write_tables(
        tmp_path, tables | {"leads": tables["leads"] + tables["leads"][:2]}
    )
    report = plans.input_validation(spark, data_dir)
    assert report.filter("check_name = 'repeated_key'").first().bad_rows == 2
    assert_same_rows(report, run_sql_specification(data_dir, "input_validation"))
