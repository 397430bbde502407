"""Intent classification from borrower utterances, for bot calls that lack a usable tag."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.codes import INTENTS
from dunlin.features.folds import SEED
from dunlin.features.space import FEATURES_COLUMN
from dunlin.functions.numbers import seeded_uniform
from dunlin.functions.text import WORD_CHARACTER, ascii_upper
from dunlin.functions.transcripts import (
    parse_transcript,
    extract_speaker_texts,
    tagged_intent,
)
from dunlin.sources.storage import pin

HOLDOUT_FRACTION = 0.2
NUM_HASH_FEATURES = 1 << 16


def predict_intents(
    callbacks_df: DataFrame,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a `predicted_intent` for each distinct parseable transcript, using naive Bayes on unigrams and bigrams.

    The model uses only the lead's own turns. A fraction of the tagged transcripts is `held_out` of training so
    that accuracy can be measured from the result. Feature hashing fixes the model's size in advance.
    """
    tag = F.col("tagged_intent")
    is_held_out = tag.isNotNull() & (
        seeded_uniform(seed, "transcript_sha256") < holdout_fraction
    )
    transcripts_df = pin(
        _deduplicate_transcripts(callbacks_df).withColumn("held_out", is_held_out)
    )
    is_training_row = tag.isNotNull() & ~F.col("held_out")
    training_intents = sorted(
        row.tagged_intent
        for row in transcripts_df.filter(is_training_row)
        .select(tag)
        .distinct()
        .collect()
    )
    metadata_cols = ["transcript_sha256", "tagged_intent", "held_out"]
    if not training_intents:
        return transcripts_df.select(
            *metadata_cols, F.lit(INTENTS[0]).alias("predicted_intent")
        )

    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        transcripts_df
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol=FEATURES_COLUMN,
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )
    intents = F.lit(training_intents)
    train_df = features_df.filter(is_training_row).withColumn(
        "label", F.array_position(intents, tag) - 1
    )
    predictions_df = NaiveBayes(smoothing=0.1).fit(train_df).transform(features_df)
    return predictions_df.select(
        *metadata_cols,
        intents[F.col("prediction").cast("int")].alias("predicted_intent"),
    )


def _deduplicate_transcripts(callbacks_df: DataFrame) -> DataFrame:
    """Return the hash, tag and lead's words for each distinct parseable transcript, without shuffling the raw text."""
    raw_json = F.col("transcript_json")
    transcript = F.col("transcript")
    parsed_transcript = F.explode(
        F.array_compact(F.array(parse_transcript(raw_json, ["intent", "turns"])))
    )
    lead_text = ascii_upper(
        F.array_join(extract_speaker_texts(transcript, "lead"), " ")
    )
    return (
        callbacks_df.filter(raw_json.isNotNull())
        .select(raw_json, parsed_transcript.alias("transcript"))
        .select(
            F.sha2(raw_json, 256).alias("transcript_sha256"),
            tagged_intent(transcript).alias("tagged_intent"),
            F.regexp_extract_all(lead_text, F.lit(f"{WORD_CHARACTER}+"), 0).alias(
                "words"
            ),
        )
        .distinct()
    )
