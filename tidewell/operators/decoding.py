"""Next-word models and sequence decoding over tables of prompts.

A model is a table ``(context, token, prob)``: the probability of ``token`` following the
word ``context``, with ``<bos>`` as the start context and ``<eos>`` as the end token.
Decoding keeps every prompt's hypotheses in a DataFrame and advances all prompts at once:
each step joins the live hypotheses to the model on their last word and ranks the
candidates in a window.  Rules that only depend on the context (temperature, top-k,
top-p) reshape the model once, before the loop; rules that depend on the sequence
(no repeated word pairs, repetition penalty, minimum length) act on the joined candidates.

Every few steps the hypotheses are written to the shared checkpoint folder and read back,
which cuts the lineage and moves finished sequences out of the loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewell.functions.random import hashed_uniform
from tidewell.functions.text import strip_white_space, words
from tidewell.session import materialize, run_folder

# Start context and end token of every sequence.
BOS, EOS = "<bos>", "<eos>"

DECODED_SCHEMA = "prompt_id bigint, seq_no int, tokens array<string>, log_prob double"


# ---------------------------------------------------------------------------------------
# Models


def next_token_table(
    texts: DataFrame,
    id_col: str = "text_id",
    body: str = "body",
    lang: str | None = "lang",
    language: str | None = "en",
) -> DataFrame:
    """``(context, token, n, prob)`` from word pairs of a corpus, with start and end markers.

    Rows repeating an id are copies and count once; equal bodies under different ids each
    count.  Each text contributes <bos>, its words, <eos> and every adjacent pair; prob is
    the pair count over the context's total.
    """
    used = texts.where(F.col(body).isNotNull())
    if lang and language:
        used = used.where(F.lower(strip_white_space(lang)) == F.lit(language))
    one_per_id = used.dropDuplicates([id_col])
    seq = F.concat(F.array(F.lit(BOS)), words(body), F.array(F.lit(EOS)))
    tokens = one_per_id.select(seq.alias("t"))
    n = F.size("t") - 1
    pairs = tokens.select(
        F.explode(F.arrays_zip(F.slice("t", 1, n).alias("context"), F.slice("t", 2, n).alias("token"))).alias("p")
    ).select("p.context", "p.token")
    counts = pairs.groupBy("context", "token").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("context"))
    return counts.withColumn("prob", F.col("n") / total)


def apply_temperature(model: DataFrame, t: float) -> DataFrame:
    """Sharpen each context's distribution to p^(1/t), renormalized (computed in log space)."""
    ctx = Window.partitionBy("context")
    logp = F.log(F.col("prob"))
    shifted = F.exp((logp - F.max(logp).over(ctx)) / F.lit(t))
    return model.withColumn("_w", shifted).withColumn(
        "prob", F.col("_w") / F.sum("_w").over(ctx)
    ).drop("_w")


def _ranked(model: DataFrame) -> Column:
    w = Window.partitionBy("context").orderBy(F.desc("prob"), F.asc("token"))
    return F.row_number().over(w)


def top_k_filter(model: DataFrame, k: int) -> DataFrame:
    """Keep each context's ``k`` likeliest tokens (ties: smaller token) and renormalize.

    ``k = 0`` keeps everything.  Spark applies the per-context limit before the shuffle.
    """
    if k <= 0:
        kept = model
    else:
        kept = model.withColumn("_rank", _ranked(model)).where(F.col("_rank") <= k).drop("_rank")
    return kept.withColumn("prob", F.col("prob") / F.sum("prob").over(Window.partitionBy("context")))


# Digits kept when comparing probability mass with the top-p threshold, so that mass equal
# to p in decimal is not lost to binary rounding.
MASS_DIGITS = 12


def top_p_filter(model: DataFrame, p: float) -> DataFrame:
    """Keep the smallest set of likeliest tokens whose mass exceeds ``p``, renormalized.

    Probabilities are first normalized per context; a token is kept when the mass of the
    tokens ranked before it is at most ``p`` (the first is always kept).
    """
    ctx = Window.partitionBy("context")
    ordered = ctx.orderBy(F.desc("prob"), F.asc("token"))
    normal = model.withColumn("prob", F.col("prob") / F.sum("prob").over(ctx))
    before = F.coalesce(
        F.sum("prob").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    marked = normal.withColumn("_before", F.round(before, MASS_DIGITS))
    kept = marked.where(F.col("_before") <= F.lit(p)).drop("_before")
    return kept.withColumn("prob", F.col("prob") / F.sum("prob").over(ctx))


def normalize(model: DataFrame) -> DataFrame:
    """Each context's probabilities divided by their sum."""
    return model.withColumn("prob", F.col("prob") / F.sum("prob").over(Window.partitionBy("context")))


# ---------------------------------------------------------------------------------------
# Prompts and candidates


def prompt_words(prompts: DataFrame, id_col: str = "prompt_id", body: str = "body") -> DataFrame:
    """``(prompt_id, tokens)``: the words of each prompt (empty for null or wordless bodies)."""
    return prompts.select(F.col(id_col).alias("prompt_id"), words(body).alias("tokens"))


def score_sequences(prompt_tokens: DataFrame, model: DataFrame) -> DataFrame:
    """``(prompt_id, n_words, log_prob)``: sum of ln P(b | a) over adjacent pairs of
    <bos> + words.  A pair missing from the model makes the score null; no words scores 0."""
    seq = F.concat(F.array(F.lit(BOS)), F.col("tokens"))
    n = F.size("tokens")
    pairs = prompt_tokens.select(
        "prompt_id",
        n.alias("n_words"),
        F.explode_outer(
            F.arrays_zip(F.slice(seq, 1, n).alias("context"), F.slice(seq, 2, n).alias("token"))
        ).alias("p"),
    ).select("prompt_id", "n_words", "p.context", "p.token")
    m = model.select(F.col("context").alias("m_context"), F.col("token").alias("m_token"), "prob")
    joined = pairs.join(
        m, (pairs["context"] == m["m_context"]) & (pairs["token"] == m["m_token"]), "left"
    )
    missing = F.sum(F.when(F.col("context").isNotNull() & F.col("prob").isNull(), 1).otherwise(0))
    total = F.coalesce(F.sum(F.log(F.col("prob"))), F.lit(0.0))
    return joined.groupBy("prompt_id", "n_words").agg(
        F.when(missing > 0, F.lit(None).cast("double")).otherwise(total).alias("log_prob")
    ).select("prompt_id", F.col("n_words").cast("int").alias("n_words"), "log_prob")


def candidates(seqs: DataFrame, model: DataFrame, how: str = "inner") -> DataFrame:
    """Every sequence row joined to the model rows of its last word (``token``, ``prob``).

    With ``how="left"`` on hypotheses, rows already ``done`` join nothing and keep a null
    token, so a decoding step leaves them unchanged.
    """
    last = F.element_at(F.col("tokens"), -1)
    with_last = seqs.where(F.size("tokens") >= 1).withColumn("_last", last)
    m = _fresh_model(model)
    cond = F.col("_last") == F.col("_context")
    if "done" in seqs.columns:
        cond = cond & ~F.col("done")
    return with_last.join(m, cond, how).drop("_context")


def _fresh_model(model: DataFrame) -> DataFrame:
    """The model with freshly aliased columns, so it can be joined once per decoding step
    within one plan without ambiguous column references."""
    return model.select(
        F.col("context").alias("_context"), F.col("token").alias("token"), F.col("prob").alias("prob")
    )


def ranked_model(model: DataFrame, folder: str) -> DataFrame:
    """The model with each token's ``rank`` in its context (prob descending, then token),
    written once so every decoding step scans it."""
    return materialize(model.withColumn("rank", _ranked(model)), f"{folder}/ranked-model")


def _fresh_ranked(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        F.col("context").alias("_context"),
        F.col("token").alias("token"),
        F.col("prob").alias("prob"),
        F.col("rank").alias("_rank"),
    )


def banned_next(n: int = 2) -> Column:
    """Tokens that would repeat an n-gram of ``tokens``: for each earlier occurrence of the
    last n-1 words, the word that followed it."""
    size = F.size("tokens")
    if n == 2:
        # Word pairs: the words that followed earlier occurrences of the last word.
        last = F.element_at("tokens", -1)
        before_last = F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1)))
        hits = F.filter(before_last, lambda i: (i < size) & (F.element_at("tokens", i) == last))
        return F.transform(hits, lambda i: F.element_at("tokens", i + 1))
    suffix = F.slice("tokens", F.greatest(size - (n - 2), F.lit(1)), n - 1)
    starts = F.sequence(F.lit(1), F.greatest(size - (n - 1), F.lit(1)))
    hits = F.filter(
        starts,
        lambda i: (i + (n - 1) <= size) & (F.slice("tokens", i, n - 1) == suffix),
    )
    return F.transform(hits, lambda i: F.element_at("tokens", i + (n - 1)))


def block_repeated_ngrams(cands: DataFrame, n: int = 2) -> DataFrame:
    """Drop candidates that would repeat an n-gram already in ``tokens``."""
    return cands.where(~F.array_contains(banned_next(n), F.col("token")))


def enforce_min_length(cands: DataFrame, min_length: int, group: list[str]) -> DataFrame:
    """Forbid <eos> while ``tokens`` has fewer than ``min_length`` words, renormalizing the
    remaining candidates of those sequences."""
    short = F.size("tokens") < min_length
    kept = cands.where(~(short & (F.col("token") == EOS)))
    total = F.sum("prob").over(Window.partitionBy(*group))
    return kept.withColumn("prob", F.when(short, F.col("prob") / total).otherwise(F.col("prob")))


def penalize_repetition(cands: DataFrame, penalty: float, out: str = "score") -> DataFrame:
    """score = ln(prob), multiplied by ``penalty`` when the token already occurs in ``tokens``."""
    logp = F.log(F.col("prob"))
    seen = F.array_contains(F.col("tokens"), F.col("token"))
    return cands.withColumn(out, F.when(seen, logp * F.lit(penalty)).otherwise(logp))


# ---------------------------------------------------------------------------------------
# Decoding loop


def start_sequences(prompt_tokens: DataFrame, max_length: int, copies: int = 1) -> DataFrame:
    """Initial hypotheses: prompts with at least one word; ``copies`` numbered 1..copies."""
    seqs = prompt_tokens.where(F.size("tokens") >= 1)
    if copies > 1:
        seqs = seqs.withColumn("seq_no", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    else:
        seqs = seqs.withColumn("seq_no", F.lit(1))
    return seqs.select(
        "prompt_id",
        F.col("seq_no").cast("int").alias("seq_no"),
        "tokens",
        F.lit(0.0).alias("log_prob"),
        (F.size("tokens") >= max_length).alias("done"),
    )


def _advance_columns(max_length: int, done_name: str = "done", keep_seq_no: bool = True) -> list[Column]:
    """Columns applying the chosen ``token`` to each hypothesis (null: nothing to choose,
    which ends it).  Built once per decoder and reused by every step, since column
    expressions are independent of the DataFrame they are applied to."""
    none = F.col("token").isNull()
    eos = F.col("token") == EOS
    tokens = F.when(none | eos, F.col("tokens")).otherwise(
        F.concat(F.col("tokens"), F.array(F.col("token")))
    )
    log_prob = F.when(none, F.col("log_prob")).otherwise(F.col("log_prob") + F.log(F.col("prob")))
    done = none | eos | (F.size(tokens) >= max_length)
    cols = [F.col("prompt_id")]
    if keep_seq_no:
        cols.append(F.col("seq_no"))
    return cols + [tokens.alias("tokens"), log_prob.alias("log_prob"), done.alias(done_name)]


def _last_word() -> Column:
    return F.element_at(F.col("tokens"), -1).alias("_last")


def run_loop(
    start: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    max_steps: int,
    label: str,
    settle_every: int = 6,
) -> DataFrame:
    """Apply ``step`` to the rows not yet ``done`` until none remain or ``max_steps`` pass.

    ``step`` must leave rows that are already ``done`` unchanged, since rows finishing in
    the middle of a burst of steps stay in it until the next write.  Every
    ``settle_every`` steps the rows are written to the shared checkpoint folder; finished
    rows stay there and only live rows continue.
    """
    spark = start.sparkSession
    folder = run_folder(spark, label)
    start.write.mode("overwrite").parquet(f"{folder}/start")
    snapshot = spark.read.parquet(f"{folder}/start")
    settled = [snapshot.where(F.col("done"))]
    live = snapshot.where(~F.col("done"))
    taken = 0
    while taken < max_steps:
        if live.isEmpty():
            break
        burst = min(settle_every, max_steps - taken)
        for i in range(burst):
            live = step(live, taken + i)
        taken += burst
        path = f"{folder}/after-{taken}"
        live.write.mode("overwrite").parquet(path)
        snapshot = spark.read.parquet(path)
        settled.append(snapshot.where(F.col("done")))
        live = snapshot.where(~F.col("done"))
    out = settled[0]
    for part in settled[1:] + [live]:
        out = out.unionByName(part)
    return out


def _steps_needed(prompt_tokens: DataFrame, max_length: int) -> int:
    shortest = prompt_tokens.where(F.size("tokens") >= 1).agg(F.min(F.size("tokens"))).first()[0]
    return 0 if shortest is None else max(0, max_length - int(shortest))


def best_per_context(model: DataFrame) -> DataFrame:
    """The likeliest token of each context (ties: smaller token)."""
    return model.withColumn("_rank", _ranked(model)).where(F.col("_rank") == 1).select(
        "context", "token", "prob"
    )


def _finish(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "prompt_id", F.col("seq_no").cast("int").alias("seq_no"), "tokens", "log_prob"
    )


def greedy_decode(
    prompt_tokens: DataFrame, model: DataFrame, max_length: int = 50, label: str = "greedy"
) -> DataFrame:
    """Append the likeliest next word until <eos>, ``max_length`` words or an unknown word.

    Without sequence-dependent rules the best token depends only on the last word, so the
    model is reduced to one row per context, written once, before the loop.
    """
    spark = prompt_tokens.sparkSession
    best = _fresh_model(materialize(best_per_context(model), f"{run_folder(spark, label)}/best"))
    cond = ~F.col("done") & (F.col("_last") == F.col("_context"))
    advance = _advance_columns(max_length)
    last = _last_word()

    def step(live: DataFrame, _: int) -> DataFrame:
        return live.select("*", last).join(best, cond, "left").select(*advance)

    start = start_sequences(prompt_tokens, max_length)
    return _finish(run_loop(start, step, _steps_needed(prompt_tokens, max_length), label))


def greedy_decode_penalized(
    prompt_tokens: DataFrame,
    model: DataFrame,
    penalty: float,
    max_length: int = 50,
    label: str = "greedy-penalized",
) -> DataFrame:
    """Greedy decoding where ln(prob) of tokens already in the sequence is multiplied by
    ``penalty``; the reported log_prob uses the unpenalized prob.

    Only the first 1 + len(tokens) successors by prob can win: a penalized token never
    overtakes an unpenalized one ranked above it, and at most len(tokens) successors are
    penalized.  The join keeps just those, instead of every successor.
    """
    spark = prompt_tokens.sparkSession
    ranked = _fresh_ranked(ranked_model(model, run_folder(spark, label)))
    cond = (
        ~F.col("done")
        & (F.col("_last") == F.col("_context"))
        & (F.col("_rank") <= F.size("tokens") + 1)
    )
    logp = F.log(F.col("prob"))
    seen = F.array_contains(F.col("tokens"), F.col("token"))
    score = F.when(seen, logp * F.lit(penalty)).otherwise(logp).alias("_score")
    order = Window.partitionBy("prompt_id", "seq_no").orderBy(
        F.desc_nulls_last("_score"), F.asc("token")
    )
    pick = F.row_number().over(order).alias("_pick")
    first = F.col("_pick") == 1
    advance = _advance_columns(max_length)
    last = _last_word()

    def step(live: DataFrame, _: int) -> DataFrame:
        joined = live.select("*", last).join(ranked, cond, "left")
        return joined.select("*", score).select("*", pick).where(first).select(*advance)

    start = start_sequences(prompt_tokens, max_length)
    return _finish(run_loop(start, step, _steps_needed(prompt_tokens, max_length), label))


# Each context's [0, 1) range is cut into this many buckets, so a uniform draw is looked up
# by (context, bucket) instead of scanning every successor of the context.
SAMPLING_BUCKETS = 64


def sampling_table(
    distribution: DataFrame, listed: DataFrame, buckets: int = SAMPLING_BUCKETS
) -> DataFrame:
    """Cumulative ranges [lo, hi) of each context's sampling distribution, with the listed
    probability of each token kept for scoring.  The last range of a context is open-ended
    so every uniform draw lands in exactly one row.  Each row is repeated for every
    bucket of width 1 / ``buckets`` its range overlaps."""
    ctx = Window.partitionBy("context")
    ordered = ctx.orderBy(F.desc("prob"), F.asc("token"))
    hi = F.sum("prob").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.row_number().over(ordered) == F.count(F.lit(1)).over(ctx)
    ranges = distribution.select(
        "context",
        "token",
        F.coalesce(
            F.sum("prob").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        ).alias("lo"),
        F.when(last, F.lit(2.0)).otherwise(hi).alias("hi"),
    )
    first_bucket = F.least(F.floor(F.col("lo") * buckets), F.lit(buckets - 1))
    last_bucket = F.least(F.floor(F.col("hi") * buckets), F.lit(buckets - 1))
    ranges = ranges.withColumn("bucket", F.explode(F.sequence(first_bucket, last_bucket)))
    listed_prob = listed.select(
        F.col("context").alias("l_context"), F.col("token").alias("l_token"), F.col("prob")
    )
    return ranges.join(
        listed_prob,
        (ranges["context"] == listed_prob["l_context"]) & (ranges["token"] == listed_prob["l_token"]),
    ).select("context", "token", "lo", "hi", "bucket", "prob")


def sample_decode(
    prompt_tokens: DataFrame,
    table: DataFrame,
    max_length: int = 50,
    copies: int = 1,
    seed: int = 0,
    label: str = "sample",
) -> DataFrame:
    """Draw each next word from a sampling table built by ``sampling_table``.

    The uniform draw of a step is a hash of (seed, prompt_id, seq_no, step), so results
    repeat for a seed on any cluster and copies of a prompt draw independently.
    """
    ranges = table.select(
        F.col("context").alias("_context"),
        F.col("token").alias("token"),
        F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"),
        F.col("bucket").alias("_bucket"),
        F.col("prob").alias("prob"),
    )
    u_bucket = F.least(F.floor(F.col("_u") * SAMPLING_BUCKETS), F.lit(SAMPLING_BUCKETS - 1))
    cond = (
        ~F.col("done")
        & (F.col("_last") == F.col("_context"))
        & (F.col("_u_bucket") == F.col("_bucket"))
        & (F.col("_u") >= F.col("_lo"))
        & (F.col("_u") < F.col("_hi"))
    )
    advance = _advance_columns(max_length)
    last = _last_word()

    def step(live: DataFrame, i: int) -> DataFrame:
        u = hashed_uniform(seed, F.col("prompt_id"), F.col("seq_no"), F.lit(i)).alias("_u")
        drawn = live.select("*", last, u).select("*", u_bucket.alias("_u_bucket"))
        return drawn.join(ranges, cond, "left").select(*advance)

    start = start_sequences(prompt_tokens, max_length, copies)
    return _finish(run_loop(start, step, _steps_needed(prompt_tokens, max_length), label))


def beam_decode(
    prompt_tokens: DataFrame,
    model: DataFrame,
    num_beams: int = 5,
    max_length: int = 50,
    no_repeat_ngram: int = 0,
    label: str = "beam",
) -> DataFrame:
    """Beam search: all kept hypotheses of a prompt, ranked, once all have ended.

    Each step extends every unfinished hypothesis by each allowed successor of its last
    word, carries finished ones over, and keeps the ``num_beams`` best by summed log
    probability (ties: smaller tokens array).  A prompt leaves the loop once all its kept
    hypotheses have ended.  A hypothesis ends on <eos>, at ``max_length`` words, or when
    its last word has no allowed successor.  Returns ``seq_no`` = rank, 1 being the best.

    A hypothesis contributes at most ``num_beams`` extensions, so only its ``num_beams``
    likeliest allowed successors are joined: ranks up to ``num_beams`` plus the number of
    barred tokens.  Ended hypotheses join nothing and come back unchanged.
    """
    spark = prompt_tokens.sparkSession
    ranked = _fresh_ranked(ranked_model(model, run_folder(spark, label)))
    by_prompt = Window.partitionBy("prompt_id")
    cond = ~F.col("ended") & (F.col("_last") == F.col("_context"))
    extra = [_last_word()]
    if no_repeat_ngram:
        # Barred tokens depend only on the hypothesis: computed once per hypothesis.
        extra.append(banned_next(no_repeat_ngram).alias("_banned"))
        cond = (
            cond
            & (F.col("_rank") <= F.size("_banned") + num_beams)
            & ~F.array_contains(F.col("_banned"), F.col("token"))
        )
    else:
        cond = cond & (F.col("_rank") <= num_beams)
    advance = _advance_columns(max_length, done_name="ended", keep_seq_no=False)
    rank = F.row_number().over(by_prompt.orderBy(F.desc("log_prob"), F.asc("tokens")))
    seq_no = rank.cast("int").alias("seq_no")
    kept = F.col("seq_no") <= num_beams
    settled = (F.min(F.col("ended").cast("int")).over(by_prompt) == 1).alias("done")

    def step(live: DataFrame, _: int) -> DataFrame:
        grown = live.select("*", *extra).join(ranked, cond, "left").select(*advance)
        return grown.select("*", seq_no).where(kept).select("*", settled)

    start = start_sequences(prompt_tokens, max_length).withColumn("ended", F.col("done"))
    start = start.select("prompt_id", "seq_no", "tokens", "log_prob", "ended", "done")
    decoded = run_loop(start, step, _steps_needed(prompt_tokens, max_length), label)
    return _finish(decoded)
