import csv
import io
import math
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dunlin.functions import csv_text, geo, numbers, text, times, transcripts
from dunlin.session import create_small_dataframe
from tests.support import ts


def evaluate(spark, column_fn, dtype, values):
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"place int, value {dtype}"
    )
    return [
        result
        for _, result in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def test_invalid_durations_are_coerced_to_zero(spark):
    texts = [
        "12",
        " 12 ",
        "1e2",
        "-1",
        ".5",
        "junk",
        "NaN",
        "12d",
        "1e999",
        "0x1p3",
        "7\n",
        "",
        None,
    ]
    assert evaluate(spark, numbers.coerce_number, "string", texts) == [
        12,
        12,
        100,
        -1,
        0.5,
        *[0] * 8,
    ]


def test_log_amount_is_null_at_minus_one_and_below(spark):
    actual = evaluate(
        spark, numbers.log_amount, "double", [0.0, math.e - 1, -1.0, -5.0, None]
    )
    assert actual == [0, pytest.approx(1), None, None, None]


def test_clip_returns_null_for_missing_values(spark):
    assert evaluate(
        spark, numbers.clip, "double", [-0.1, 0.4, 1.2, inf, nan, None]
    ) == [0, 0.4, 1, 1, None, None]


def test_positive_label_requires_target_strictly_above_half(spark):
    assert evaluate(
        spark, numbers.threshold_label, "double", [0.49, 0.5, 0.51, nan, None]
    ) == [0, 0, 1, 0, 0]


def test_flags_are_zero_for_nulls_and_inexact_matches(spark):
    statuses = ["sent", "SENT", "sent ", None]
    assert evaluate(
        spark,
        lambda value: numbers.flag_in(value, ["sent", "READ"]),
        "string",
        statuses,
    ) == [1, 0, 0, 0]
    assert evaluate(
        spark, lambda value: numbers.flag_equals(value, "sent"), "string", statuses
    ) == [1, 0, 0, 0]


def test_safe_rate_is_zero_unless_denominator_is_positive(spark):
    assert evaluate(
        spark, lambda total: numbers.safe_rate(F.lit(1), total), "int", [4, 0, -2, None]
    ) == [0.25, 0, 0, 0]


def test_days_since_counts_24_hour_periods_not_calendar_days(spark):
    as_of = F.lit("2025-03-10 01:00:00").cast("timestamp_ntz")
    timestamps = [
        ts("2025-03-09 23:00"),
        ts("2025-03-09 01:00:00.000001"),
        ts("2025-03-09 01:00"),
        None,
    ]
    assert evaluate(
        spark, lambda time: times.days_since(time, as_of), "timestamp_ntz", timestamps
    ) == [0, 0, 1, None]


def test_hour_start_preserves_hour_in_dst_gap(spark):
    assert evaluate(
        spark, times.hour_start, "timestamp_ntz", [ts("2025-03-09 02:30")]
    ) == [ts("2025-03-09 02:00")]


def test_parse_time_supports_custom_format(spark):
    texts = ["09/03/2025 02:30", "?"]
    actual = evaluate(
        spark,
        lambda value: times.parse_time(value, "dd/MM/yyyy HH:mm"),
        "string",
        texts,
    )
    assert actual == [ts("2025-03-09 02:30"), None]


def test_has_word_matches_literal_whole_words(spark):
    remarks = ["a.b", "A.B-c", "axb", "éa.b", "a.b́", "a.b_1", "𠀀a.b"]
    assert evaluate(
        spark, lambda value: text.has_word(value, "a.b"), "string", remarks
    ) == [1, 1, 0, 0, 0, 1, 0]


def test_distances_along_the_equator(spark):
    zero = F.lit(0.0)
    actual = evaluate(
        spark,
        lambda lon: geo.distance_km(zero, zero, zero, lon),
        "double",
        [0.0, 90.0, 180.0],
    )
    assert actual == pytest.approx([0, 6371 * math.pi / 2, 6371 * math.pi])


def test_transcript_must_be_single_valid_json_object(spark):
    # Synthetic transcripts: the first two are valid, and the rest are deliberately malformed.
    texts = ['{"intent":"pay"}', '{"intent":"x","intent":"pay"}']
    texts += ['{"intent":"pay"}]}', '{"intent":"pay",}', '{"a":NaN}']
    actual = evaluate(
        spark,
        lambda value: transcripts.parse_transcript(value, ["intent"]),
        "string",
        texts,
    )
    assert [parsed and parsed.intent for parsed in actual] == [
        "pay",
        "pay",
        None,
        None,
        None,
    ]
    assert actual[2:] == [None] * 3


def test_parse_transcript_tolerates_nested_duplicate_keys(spark):
    # Synthetic transcripts.
    texts = ['{"intent":"pay","sentiment":{"a":1,"a":2}}']
    texts += ['{"sentiment":1,"turns":[{"speaker":"lead","text":"a","text":"b"}]}']

    def extract_fields(value):
        parsed = transcripts.parse_transcript(value, ["intent", "sentiment", "turns"])
        return F.struct(
            parsed["intent"],
            transcripts.extract_sentiment(parsed),
            transcripts.extract_speaker_texts(parsed, "lead"),
        )

    assert list(map(tuple, evaluate(spark, extract_fields, "string", texts))) == [
        ("pay", None, []),
        (None, 1.0, ["b"]),
    ]


def test_extract_speaker_texts_filters_by_speaker(spark):
    # Synthetic conversation.
    turns = '[{"speaker":"bot","text":"Hello"},{"text":"not now","speaker":"lead"},5,{"speaker":"lead"}]'

    def extract_lead_texts(value):
        return transcripts.extract_speaker_texts(
            transcripts.parse_transcript(value, ["turns"]), "lead"
        )

    assert evaluate(
        spark,
        extract_lead_texts,
        "string",
        [f'{{"turns":{turns}}}', '{"turns":3}', "{}"],
    ) == [["not now"], [], []]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"é😀\\'), min_size=2, max_size=5), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    def parse_fields(line):
        return F.transform(csv_text.split_raw_fields(line), csv_text.unquote)

    assert (
        evaluate(spark, parse_fields, "string", buffer.getvalue().splitlines())
        == records
    )
