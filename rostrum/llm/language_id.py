"""Word-based language identification with backoff to character n-grams.

The cost of an in-vocabulary word for a language is its negative log frequency in that language.
An out-of-vocabulary word costs the mean over its known n-grams, using the largest n with a match.
The prediction is the language with the lowest total cost over the text. Costs are stored as
savings: the reduction in cost relative to a feature unseen in that language.

The model is a table of every word and n-gram, so it grows with the corpus. Only the most frequent
words are broadcast, which scores most of the text without a shuffle. Each remaining distinct word
is looked up once, using joins.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    join_large_table,
    wrap_with_doc_key,
    text_or_empty,
    unwrap_rows,
    exclude_documents,
)
from rostrum.llm.lexicon import Lexicon, count_words, hash_words
from rostrum.operators.joins import lookup_join, union_all
from rostrum.sources.scratch import Workspace, materialize

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
MAX_BROADCAST_ENTRIES = 2_000_000
MIN_SCORE = 0.5

# Sentinel n-gram size that marks whole-word features.
_WHOLE_WORD = 0
_BACKOFF_ORDER = (_WHOLE_WORD, *range(MAX_NGRAM_SIZE, 0, -1))
# Savings are quantized to integer multiples of this step so that sums are order-independent.
_QUANTIZATION_STEP = 2.0**-24
_EVIDENCE_DDL = (
    f"{DOC_KEY_DDL}, doc_id long, n_words long, evidence array<long>, "
    "unlisted array<struct<word: string, n: long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with sorted labels, a full feature table and a broadcast lexicon."""

    languages: tuple[str, ...]
    features: DataFrame
    lexicon: Lexicon

    @classmethod
    def fit(
        cls, docs: DataFrame, max_entries: int = MAX_BROADCAST_ENTRIES
    ) -> "LanguageModel":
        """Train on the ``text`` of all rows with a non-null ``lang``, including duplicate rows.

        At most ``max_entries`` (word, language) pairs are broadcast. This does not affect results.
        """
        labelled = docs.filter(F.col("lang").isNotNull())
        labelled = labelled.select(F.col("lang").cast("string"), _valid_text())
        with Workspace() as workspace:
            word_counts = workspace.store(
                labelled.mapInArrow(count_words, "lang string, word string, n long")
                .groupBy("lang", "word")
                .agg(F.sum("n").alias("n"))
            )
            languages = sorted(
                row.lang for row in word_counts.select("lang").distinct().collect()
            )
            features = workspace.keep(
                _build_feature_table(word_counts, languages, workspace)
            )
        return cls(
            tuple(languages),
            features,
            _build_frequent_lexicon(features, len(languages), max_entries),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``DOC_KEY``, ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row.

        Text that is null or has no letters gets ``und`` and a score of 0, as does all text if the
        model has no languages. Ties go to the language that sorts first. Duplicate rows are
        preserved, and other columns are ignored.
        """
        lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(
            tuple(self.lexicon)
        )
        texts = wrap_with_doc_key(docs).select(*DOC_KEY, "doc_id", _valid_text())
        lexicon_scores = texts.mapInArrow(
            lambda batches: Lexicon(*lexicon_broadcast.value).weigh(batches),
            _EVIDENCE_DDL,
        )
        with Workspace() as workspace:
            lexicon_scores = workspace.store(
                lexicon_scores.withColumn("number", F.monotonically_increasing_id())
            )
            unmatched_words = lexicon_scores.select("number", F.inline("unlisted"))
            savings = self._look_up(
                workspace.store(unmatched_words.select("word").distinct()), workspace
            )
            lookup_scores = (
                join_large_table(
                    unmatched_words.select("number", "n", _word_id()),
                    savings,
                    "word_id",
                    "inner",
                )
                .groupBy("number", "language")
                .agg(F.sum(F.col("n") * F.col("saving")).alias("sum"))
                .groupBy("number")
                .agg(
                    F.map_from_entries(
                        F.collect_list(F.struct("language", "sum"))
                    ).alias("more")
                )
            )
            evidence = F.transform(
                "evidence",
                lambda score, language_idx: score
                + F.ifnull(F.col("more")[language_idx], F.lit(0)),
            )
            scored = join_large_table(
                lexicon_scores.drop("unlisted"), lookup_scores, "number"
            )
            scored = scored.withColumn("evidence", evidence)
            return workspace.keep(scored.select(*DOC_KEY, "doc_id", *self._verdict()))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns using ``predict``."""
        result_cols = {name: F.col(name) for name in ("lang_pred", "score")}
        predictions = self.predict(docs).select(*DOC_KEY, *result_cols).distinct()
        return unwrap_rows(
            lookup_join(wrap_with_doc_key(docs), predictions, DOC_KEY), result_cols
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: any) with a score above
        ``min_score``. If the model has no languages, only texts without letters are dropped.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        is_allowed = F.col("lang_pred").isin(list(languages or self.languages))
        rejected = self.predict(docs).filter(
            ~is_allowed | (F.col("score") <= min_score)
        )
        return exclude_documents(docs, materialize(rejected.select(*DOC_KEY)))

    def _look_up(self, words: DataFrame, workspace: Workspace) -> DataFrame:
        """Return ``word_id, language, saving``. Unmatched words back off to shorter n-grams."""
        scores_by_size = []
        for ngram_size in _BACKOFF_ORDER:
            words = words.select("word", _word_id())
            word_features = words.select("word_id", _extract_word_features(ngram_size))
            model_features = self.features.filter(F.col("size") == ngram_size).select(
                "feature", "savings"
            )
            n_matched = F.sum("n").over(Window.partitionBy("word_id"))
            mean_saving = F.round(F.col("sum") / n_matched).cast("long")
            scored = workspace.store(
                join_large_table(word_features, model_features, "feature", "inner")
                .select("word_id", F.posexplode("savings").alias("place", "entry"))
                .groupBy("word_id", "entry.language")
                .agg(
                    F.sum("entry.saving").alias("sum"),
                    F.count_if(F.col("place") == 0).alias("n"),
                )
                .select("word_id", "language", mean_saving.alias("saving"))
            )
            scores_by_size.append(scored)
            if ngram_size == _BACKOFF_ORDER[-1]:
                break
            words = workspace.store(
                join_large_table(words, scored, "word_id", "left_anti")
            )
            if words.isEmpty():
                break
        return union_all(scores_by_size)

    def _verdict(self) -> tuple[Column, Column]:
        """Return the predicted language and its softmax score. Evidence is divided by
        ``sqrt(n_words)`` because the words in a text are highly correlated."""
        can_predict = (F.col("n_words") > 0) & F.lit(bool(self.languages))
        max_evidence = F.array_max("evidence")
        scale = _QUANTIZATION_STEP / F.sqrt("n_words")
        best_position = F.array_position("evidence", max_evidence).cast("int")
        prediction = F.element_at(_language_array(list(self.languages)), best_position)
        sum_exp = F.aggregate(
            "evidence",
            F.lit(0.0),
            lambda acc, x: acc + F.exp((x - max_evidence) * scale),
        )
        return (
            F.when(can_predict, prediction).otherwise(UNDETERMINED).alias("lang_pred"),
            F.when(can_predict, 1 / sum_exp).otherwise(0.0).alias("score"),
        )


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _word_id() -> Column:
    """Hash ``word`` to a compact key for its n-gram rows, since a word can be as long as a text."""
    return F.xxhash64("word").alias("word_id")


def _language_array(languages: list[str]) -> Column:
    return F.lit(languages).cast("array<string>")


def _extract_word_features(ngram_size: int) -> Column:
    """Return ``word`` or its exploded n-grams. For n > 1, spaces mark the word boundaries."""
    if ngram_size == _WHOLE_WORD:
        return F.col("word").alias("feature")
    padding = F.lit(" " if ngram_size > 1 else "")
    ngrams = F.regexp_extract_all(
        F.concat(padding, "word", padding), F.lit(f"(?=(.{{{ngram_size}}}))."), 1
    )
    return F.explode(ngrams).alias("feature")


def _build_feature_table(
    word_counts: DataFrame, languages: list[str], workspace: Workspace
) -> DataFrame:
    """Build the ``size, feature, n, savings`` table from per-language word counts.

    Unseen features are smoothed to the frequency of a 0.5 count in the language with the most data.
    """
    group_cols = ["lang", "size"]
    features_by_size = (
        word_counts.select(
            "lang", F.lit(n).alias("size"), "n", _extract_word_features(n)
        )
        for n in _BACKOFF_ORDER
    )
    counts = workspace.store(
        union_all(features_by_size)
        .groupBy(*group_cols, "feature")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    unseen_frequency = 0.5 / F.max("total").over(Window.partitionBy("size"))
    saving = F.log(F.col("n") / F.col("total") / F.col("lacking"))
    entry = F.struct(
        (F.array_position(_language_array(languages), F.col("lang")) - 1)
        .cast("int")
        .alias("language"),
        F.round(saving / _QUANTIZATION_STEP).cast("long").alias("saving"),
    )
    return (
        lookup_join(
            counts,
            workspace.store(totals.withColumn("lacking", unseen_frequency)),
            group_cols,
        )
        .groupBy("size", "feature")
        .agg(F.sum("n").alias("n"), F.collect_list(entry).alias("savings"))
    )


def _build_frequent_lexicon(
    features: DataFrame, n_languages: int, max_entries: int
) -> Lexicon:
    """Collect frequent words, using the lowest power-of-two count cutoff that fits ``max_entries``.

    Words seen only once are always looked up by join. They make up most of any vocabulary, and
    broadcasting would copy each one to every worker for a single use.
    """
    words = features.filter((F.col("size") == _WHOLE_WORD) & (F.col("n") > 1))
    words = words.withColumn("power", F.floor(F.log2("n")))
    bucket_sizes = sorted(
        words.groupBy("power").agg(F.sum(F.size("savings"))).collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
        if total <= max_entries
    ]
    entries = (
        words.filter(F.col("power").isin(selected_buckets))
        .select(
            F.arrow_udf(hash_words, "long")("feature").alias("word"),
            F.inline("savings"),
        )
        .toArrow()
        .sort_by("word")
    )
    return Lexicon(n_languages, *(column.to_numpy() for column in entries.columns))
