"""Parse the JSON transcripts of voice-bot calls."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunlin.codes import INTENTS

# Any JSON value can be read as a string. A variant also distinguishes numbers from numeric strings.
TRANSCRIPT_FIELD_TYPES = {"intent": "string", "sentiment": "variant", "turns": "string"}
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_transcript(text: Column, fields: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct. Return null unless the entire text is one valid JSON object."""
    parsed = _parse_strict_json_object(
        text, {field: TRANSCRIPT_FIELD_TYPES[field] for field in fields}
    )
    if "sentiment" not in fields:
        return parsed
    # Valid JSON with duplicate keys cannot be parsed as a variant. Such a sentiment is not numeric anyway, so use null.
    as_strings = F.array(
        _parse_strict_json_object(text, dict.fromkeys(fields, "string"))
    )
    fallback = F.transform(
        as_strings,
        lambda record: record.withField("sentiment", F.lit(None).cast("variant")),
    )
    return F.coalesce(parsed, fallback[0])


def _parse_strict_json_object(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a single JSON object, returning null if it is malformed or has trailing content.

    Spark's JSON parsers ignore everything after the object's closing brace. To detect trailing content, the text is
    wrapped in an array followed by its own checksum, which must then parse as the second element.
    """
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',{"_end":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields}, _end: string>>, damaged string",
        STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(record: Column) -> Column:
        checksum_matches = F.get(record["items"], 1)["_end"] == checksum.cast("string")
        return F.when(
            record["damaged"].isNull() & checksum_matches,
            F.get(record["items"], 0).dropFields("_end"),
        )

    # Binding the result to a lambda argument makes Spark parse once instead of once per reference.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def tagged_intent(transcript: Column, intents: Sequence[str] = INTENTS) -> Column:
    """Return the intent tagged by the bot if it exactly matches one of `intents`, otherwise null."""
    return F.when(transcript["intent"].isin(*intents), transcript["intent"])


def extract_sentiment(transcript: Column) -> Column:
    """Return the sentiment if it is a JSON number, otherwise null. Numeric strings are ignored."""
    value = transcript["sentiment"]
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def extract_speaker_texts(transcript: Column, speaker: str) -> Column:
    """Return the texts of a speaker's turns in order, or an empty array if there are none."""
    raw_turns = F.from_json(transcript["turns"], "array<string>")
    turns = F.transform(
        raw_turns, lambda raw_turn: F.from_json(raw_turn, "speaker string, text string")
    )
    texts = F.array_compact(
        F.filter(turns, lambda turn: turn["speaker"] == speaker)["text"]
    )
    return F.coalesce(texts, F.array().cast("array<string>"))
