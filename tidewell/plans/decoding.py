"""Jobs over ``prompts`` (prompt_id, body), ``lm_transitions`` and ``corpus_texts``.

Prompts are split into words (maximal runs of a-z in the lower-cased body); prompts
without words are not decoded.  Decoders return ``(prompt_id, seq_no, tokens, log_prob)``
where log_prob sums ln(listed prob) over the chosen tokens, <eos> included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import decoding
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

# Longest sequence, prompt words included.
MAX_LENGTH = 50
# Beam search width and the number of ranked continuations returned.
NUM_BEAMS, N_BEST = 5, 5
# Word pairs may not repeat in no-repeat beam search.
NO_REPEAT_NGRAM = 2
# Repetition penalty factor on ln(prob) of words already in the sequence.
REPETITION_PENALTY = 1.2
# Minimum words before the end marker is allowed.
MIN_LENGTH = 5
# Sampling: seed, temperature, top-k, top-p, and the combined filters of sample_many.
SEED, TEMPERATURE, TOP_K, TOP_P = 0, 0.7, 50, 0.92
MANY_TOP_K, MANY_TOP_P, MANY_SAMPLES = 50, 0.95, 3


def _model(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lm_transitions").select("context", "token", "prob")


def _prompt_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.prompt_words(read_table(spark, data_dir, "prompts"))


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a derived model once so every decoding step scans it instead of recomputing it."""
    return materialize(df, f"{run_folder(spark, label)}/table")


def next_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional next-word table of the English corpus texts, with <bos> and <eos>."""
    return decoding.next_token_table(read_table(spark, data_dir, "corpus_texts"))


def score_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each prompt's words after <bos> under the model."""
    return decoding.score_sequences(_prompt_tokens(spark, data_dir), _model(spark, data_dir))


def next_token_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows of each prompt's last word."""
    cands = decoding.candidates(_prompt_tokens(spark, data_dir), _model(spark, data_dir))
    return cands.select("prompt_id", "token", "prob")


def no_repeat_ngram_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates minus those repeating a word pair of the prompt."""
    cands = decoding.candidates(_prompt_tokens(spark, data_dir), _model(spark, data_dir))
    return decoding.block_repeated_ngrams(cands, NO_REPEAT_NGRAM).select("prompt_id", "token", "prob")


def min_length_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates without <eos> for prompts shorter than five words, renormalized."""
    cands = decoding.candidates(_prompt_tokens(spark, data_dir), _model(spark, data_dir))
    return decoding.enforce_min_length(cands, MIN_LENGTH, ["prompt_id"]).select(
        "prompt_id", "token", "prob"
    )


def repetition_penalty_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates scored ln(prob), penalized when the word is already in the prompt."""
    cands = decoding.candidates(_prompt_tokens(spark, data_dir), _model(spark, data_dir))
    return decoding.penalize_repetition(cands, REPETITION_PENALTY).select("prompt_id", "token", "score")


def temperature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every context's distribution sharpened with temperature 0.7."""
    return decoding.apply_temperature(_model(spark, data_dir), TEMPERATURE)


def top_k_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty likeliest tokens of every context, renormalized."""
    return decoding.top_k_filter(_model(spark, data_dir), TOP_K)


def top_p_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest likeliest set with mass above 0.92 in every context, renormalized."""
    return decoding.top_p_filter(_model(spark, data_dir), TOP_P)


def greedy_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy continuation of every prompt, up to fifty words."""
    return decoding.greedy_decode(_prompt_tokens(spark, data_dir), _model(spark, data_dir), MAX_LENGTH)


def greedy_decode_corpus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy continuation with a next-word model built from the English corpus."""
    table = decoding.next_token_table(read_table(spark, data_dir, "corpus_texts"))
    model = _stored(spark, table.select("context", "token", "prob"), "corpus-model")
    return decoding.greedy_decode(_prompt_tokens(spark, data_dir), model, MAX_LENGTH)


def greedy_decode_repetition_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy continuation with words already in the sequence penalized by 1.2."""
    return decoding.greedy_decode_penalized(
        _prompt_tokens(spark, data_dir), _model(spark, data_dir), REPETITION_PENALTY, MAX_LENGTH
    )


def _best_beam(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("seq_no") == 1)


def beam_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of five beams for every prompt."""
    decoded = decoding.beam_decode(
        _prompt_tokens(spark, data_dir), _model(spark, data_dir), NUM_BEAMS, MAX_LENGTH
    )
    return _best_beam(decoded)


def beam_decode_no_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of five beams that never repeat a word pair."""
    decoded = decoding.beam_decode(
        _prompt_tokens(spark, data_dir), _model(spark, data_dir), NUM_BEAMS, MAX_LENGTH,
        no_repeat_ngram=NO_REPEAT_NGRAM,
    )
    return _best_beam(decoded)


def n_best_beams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best no-repeat beams of every prompt, ranked."""
    decoded = decoding.beam_decode(
        _prompt_tokens(spark, data_dir), _model(spark, data_dir), NUM_BEAMS, MAX_LENGTH,
        no_repeat_ngram=NO_REPEAT_NGRAM,
    )
    return decoded.where(F.col("seq_no") <= N_BEST)


def _sample(spark, data_dir, distribution: DataFrame, label: str, copies: int = 1) -> DataFrame:
    listed = _model(spark, data_dir)
    table = _stored(spark, decoding.sampling_table(distribution, listed), label)
    return decoding.sample_decode(
        _prompt_tokens(spark, data_dir), table, MAX_LENGTH, copies=copies, seed=SEED, label=label
    )


def sample_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuation by draws from the model's full next-word distribution."""
    return _sample(spark, data_dir, decoding.normalize(_model(spark, data_dir)), "sample")


def sample_decode_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuation by draws from the distribution sharpened with temperature 0.7."""
    dist = decoding.apply_temperature(_model(spark, data_dir), TEMPERATURE)
    return _sample(spark, data_dir, dist, "sample-temperature")


def sample_decode_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuation by draws among the fifty likeliest next words."""
    dist = decoding.top_k_filter(_model(spark, data_dir), TOP_K)
    return _sample(spark, data_dir, dist, "sample-top-k")


def sample_decode_top_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuation by draws from the top-p 0.92 set."""
    dist = decoding.top_p_filter(_model(spark, data_dir), TOP_P)
    return _sample(spark, data_dir, dist, "sample-top-p")


def sample_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three independent continuations per prompt with top-k 50 then top-p 0.95."""
    dist = decoding.top_p_filter(decoding.top_k_filter(_model(spark, data_dir), MANY_TOP_K), MANY_TOP_P)
    return _sample(spark, data_dir, dist, "sample-many", copies=MANY_SAMPLES)
