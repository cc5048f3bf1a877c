"""Predefined corpus reports. Each takes a SparkSession and a data directory and scans a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import bpe, exact_dedup, mixing, quality, repeats, secrets, simhash
from matchframe.llm.crf import LinearChainCRF
from matchframe.llm.documents import read_table
from matchframe.llm.markov import RandomnessModel
from matchframe.llm.token_counts import count_tokens
from matchframe.llm.vector_search import find_nearest_neighbours
from matchframe.llm.vocabulary import Vocabulary

CONTEXT_TOKENS = 512
ROWS_PER_QUERY = 20
SOURCE_WEIGHTS = mixing.cycled_weights([3, 1, 2])


def held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Fit the quality model on a data directory, excluding the held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").where(~held_out())
    return quality.fit_quality_model(read_table(spark, data_dir), train_labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as repeated passages of at least 200 bytes."""
    return repeats.remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group."""
    return exact_dedup.find_duplicate_groups(read_table(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and whether it exceeds the context length."""
    counts = count_tokens(read_table(spark, data_dir), Vocabulary.load())
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "overlap")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's token ids and of the text decoded from them."""
    return bpe.encode_and_decode(read_table(spark, data_dir), Vocabulary.load()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", "token_ids"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and predicted label."""
    scores = quality.score_documents(
        read_table(spark, data_dir), quality_model(spark, data_dir)
    )
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the rule matches, plus all spans."""

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    documents = read_table(spark, data_dir)
    model = RandomnessModel.fit(secrets.generate_labelled_samples(documents))
    return secrets.find_secrets(documents, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.RULES
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.RULES)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    plan = mixing.plan_mix(read_table(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % ROWS_PER_QUERY == 0)
    )
