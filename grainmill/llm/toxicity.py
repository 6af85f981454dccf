"""Toxicity scoring on deobfuscated text.

The model is a logistic regression on lexical features (cues): whole words, and prefixes that cover inflected forms.
L1 regularization favors predictive cues over words that merely co-occur with them, leaving a small, interpretable
vocabulary.
"""

import math
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.llm.corpus import with_derived_columns, labelled_texts, store
from grainmill.llm.deobfuscation import Deobfuscator
from grainmill.llm.texts import apply_row_udf, apply_text_udf

# A cue is either a whole word followed by this end-of-word marker, or a word prefix.
WORD_END = "_"
STEM_LENGTHS = (4, 5, 6, 7)
MIN_TOXIC_EXAMPLES = 2
EXAMPLES_PER_TASK = 25_000


def _distinct_words(text: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", text))


class _CueFinder:
    """Extracts cues and their strength from a text's distinct words. A prefix check filters out most words early."""

    def __init__(self, cues: Collection[str]):
        self.cues = set(cues)
        self.beginnings = {
            cue.removesuffix(WORD_END)[: STEM_LENGTHS[0]] for cue in cues
        }

    def __call__(self, words: Collection[str]) -> tuple[list[str], float]:
        prefixes = self.beginnings
        prefix_length = STEM_LENGTHS[0]
        candidates = {
            word + WORD_END for word in words if word[:prefix_length] in prefixes
        }
        matched_cues = self.cues.intersection(
            word[:length] for word in candidates for length in (*STEM_LENGTHS, None)
        )
        return sorted(matched_cues), _cue_strength(len(words))


def _cue_strength(n_distinct_words: int) -> float:
    """Return the length normalization factor for cues.

    The factor is 1 at about 140 distinct words and lower for longer texts, where chance matches are more likely.
    """
    return 5 / math.log(10 + n_distinct_words)


def _log_likelihood_ratio(n_toxic: Column, n_total: Column, base_rate: float) -> Column:
    def compute_term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (n_total * rate))
        ).otherwise(0.0)

    return compute_term(n_toxic, base_rate) + compute_term(
        n_total - n_toxic, 1 - base_rate
    )


def _candidate_cues(examples: DataFrame, base_rate: float, max_cues: int) -> list[str]:
    """Select the top cues by log-likelihood ratio, among those with at least twice the baseline odds of toxicity."""
    word = F.concat("word", F.lit(WORD_END))
    cues = F.array_distinct(
        F.array(word, *(F.substring(word, 1, length) for length in STEM_LENGTHS))
    )
    n_toxic = F.col("n_toxic")
    n_total = F.col("n_all")
    ranked_df = (
        examples.select("label", F.explode(F.split("words", " ")).alias("word"))
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.sum("label").alias("n_toxic"), F.count("*").alias("n_all"))
        .select(F.explode(cues).alias("cue"), n_toxic, n_total)
        .groupBy("cue")
        .agg(F.sum(n_toxic).alias("n_toxic"), F.sum(n_total).alias("n_all"))
        .filter(
            (n_toxic >= MIN_TOXIC_EXAMPLES)
            & (n_toxic * (1 - base_rate) >= 2 * base_rate * (n_total - n_toxic))
        )
        .orderBy(_log_likelihood_ratio(n_toxic, n_total, base_rate).desc(), "cue")
    )
    return [row.cue for row in ranked_df.limit(max_cues).collect()]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier whose log-odds are `intercept` plus the matched cues' `weights`, scaled by cue strength."""

    deobfuscator: Deobfuscator
    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_train_rows: int = 100_000,
        max_cues: int = 2_000,
        penalty: float = 0.6,
    ) -> "ToxicityModel":
        """Fit the deobfuscator's character model on all texts, and the cue weights on (`doc_id`, `toxic`) labels.

        Labeled IDs are sampled by hash down to `max_train_rows` if there are more. Examples are deduplicated by text
        and label, class weights are balanced, and null labels are ignored. If either class is missing, the model has
        no cues and scores every text with the smoothed toxic rate, which is below 0.5 if no examples are toxic.
        """
        deobfuscator = Deobfuscator.fit(documents)
        words = apply_text_udf(
            lambda text: " ".join(_distinct_words(deobfuscator.restore(text))), "string"
        )
        examples = store(
            labelled_texts(documents, labels, "toxic", max_train_rows)
            .select(
                "label", F.xxhash64("text").alias("text_hash"), words.alias("words")
            )
            .dropDuplicates(["label", "text_hash"])
        )
        n_total, n_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        cues = (
            _candidate_cues(examples, n_toxic / n_total, max_cues)
            if 0 < n_toxic < n_total
            else []
        )
        if not cues:
            return cls(
                deobfuscator, {}, math.log((n_toxic + 0.5) / (n_total - n_toxic + 1))
            )

        find_cues = _CueFinder(cues)
        cue_features = apply_row_udf(
            lambda words: find_cues(words.split()),
            "cues array<string>, strength double",
            "words",
        )
        class_weight = F.when(
            F.col("label") == 1, (n_total - n_toxic) / n_toxic
        ).otherwise(1.0)
        train_df = store(
            with_derived_columns(examples, cue_features).select(
                "label", class_weight.alias("weight"), "cues", "strength"
            )
        )
        stages = [
            CountVectorizerModel.from_vocabulary(cues, "cues", "present", binary=True),
            Interaction(inputCols=["present", "strength"], outputCol="features"),
            LogisticRegression(
                weightCol="weight",
                regParam=penalty / (2 * (n_total - n_toxic)),
                elasticNetParam=0.5,
                standardization=False,
                maxIter=60,
            ),
        ]
        lr_model = (
            Pipeline(stages=stages)
            .fit(train_df.coalesce(math.ceil(n_total / EXAMPLES_PER_TASK)))
            .stages[-1]
        )
        weights = zip(cues, lr_model.coefficients.toArray().tolist(), strict=True)
        return cls(
            deobfuscator,
            {cue: weight for cue, weight in weights if weight},
            lr_model.intercept,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the `cues` found in each row's full deobfuscated text, and a toxicity `score` from 0 to 1.

        Null or empty texts have no cues and get the baseline score. Only the text is read, so identical texts get the
        same score, with or without an ID. Other columns are preserved unless an output column has the same name.
        Empty input produces an empty result.
        """
        deobfuscator = self.deobfuscator
        weights = self.weights
        intercept = self.intercept
        find_cues = _CueFinder(weights)

        def score_text(text: bytes) -> tuple[list[str], float]:
            cues, strength = find_cues(_distinct_words(deobfuscator.restore(text)))
            return (
                cues,
                (
                    1
                    + math.tanh(
                        (intercept + strength * sum(weights[cue] for cue in cues)) / 2
                    )
                )
                / 2,
            )

        return with_derived_columns(
            documents,
            apply_text_udf(score_text, "struct<cues: array<string>, score: double>"),
        )
