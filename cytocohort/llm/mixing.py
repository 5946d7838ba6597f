"""Mix sources into a stream with a fixed token budget using temperature sampling.

A source's weight is its token share raised to an exponent: 1 preserves the corpus distribution,
and 0 weights all sources equally. Each source then fills its quota with blocks of documents, in a
new random order for each epoch. Only built-in expressions are used, all randomness comes from
hashing the data, and neither a single source nor the list of sources has to fit in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Row

from cytocohort.functions.sql import array_of, exprs, literal, over
from cytocohort.llm.documents import WORD_PATTERN, stash_columns, restore_columns
from cytocohort.operators.joins import lookup_join
from cytocohort.operators.running import FRAME_THROUGH_CURRENT_ROW, add_running_totals
from cytocohort.runtime.scratch import materialize

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
HALVINGS_PER_PASS = 7
BISECTION_PASSES = 3
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling a source mixture.

    `flattening` sets the target entropy of the weights: 0 matches the corpus distribution, and 1
    matches uniform weights. The target is relaxed if any source would exceed `max_epochs`.
    `token_budget` defaults to the corpus size. `block_docs` is the approximate maximum number of
    documents per block.
    """

    flattening: float = 0.5
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_docs: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.flattening <= 1:
            raise ValueError("flattening must lie between 0 and 1")


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return one row for each time a document is sampled, with its original columns plus:

    - `n_tokens`, its word count, and the zero-based `epoch` of its source;
    - `position`, from 0 to 1: sorting by it interleaves the sources evenly;
    - the `weight` of its source, and the `exponent` used to compute it.

    Existing columns with these names are replaced. A source exceeds its quota by less than one
    document, regardless of length, and sample counts within a source differ by at most one. A null
    source is treated as its own source. Null texts and texts without words are never sampled, so
    input with no words returns no rows. Duplicate rows and null ids count as separate documents.
    Raises ValueError if the budget exceeds `max_epochs` times the corpus size.
    """
    added_columns = ("n_tokens", "epoch", "position", "weight", "exponent")
    return restore_columns(_sample_mixture(docs, config), docs, *added_columns)


def get_mixed_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows sampled by `mix_sources`, with only their original columns."""
    return restore_columns(_sample_mixture(docs, config), docs)


def _sample_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    n_blocks = max(1, ceil(docs.count() / config.block_docs))
    rows = stash_columns(docs, "doc_id", "text", "source").selectExpr(
        "*",
        "struct(source) AS origin",
        f"bigint(regexp_count(coalesce(text, ''), {WORD_PATTERN})) AS n_tokens",
        f"xxhash64({config.seed}, doc_id, text) AS lot",
        f"pmod(lot, {n_blocks}) AS block",
    )
    blocks = materialize(
        rows.groupBy("origin", "block")
        .agg(*exprs("sum(n_tokens) AS tokens"))
        .where("tokens > 0")
    )
    sources = materialize(
        blocks.groupBy("origin").agg(*exprs("sum(tokens) AS source_tokens"))
    )
    schedule = _permute_blocks(blocks, _add_token_quotas(sources, config), config.seed)
    block_window = over(["origin", "block"], ["lot"], FRAME_THROUGH_CURRENT_ROW)
    return (
        rows.selectExpr("*", f"sum(n_tokens) {block_window} - n_tokens AS before")
        .join(schedule, ["origin", "block"])
        .where("n_tokens > 0 AND start + before < quota")
        .selectExpr("*", "(start + before) / quota AS position")
    )


def _add_token_quotas(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add the `exponent`, and each source's `weight` and token `quota`."""
    total = sources.selectExpr("sum(source_tokens)").first()[0]
    if total is None:
        return sources.selectExpr("*", "1D AS exponent", "0D AS weight", "0L AS quota")
    budget = total if config.token_budget is None else config.token_budget
    if budget > config.max_epochs * total:
        raise ValueError(
            f"{config.max_epochs} epochs of {total} tokens can't fill {budget}"
        )

    shares = sources.selectExpr("*", f"source_tokens / {literal(total)} AS share")
    best = _bisect_exponent(
        shares, config.flattening, config.max_epochs * total / max(budget, 1)
    )
    return shares.selectExpr(
        "*",
        f"{literal(best.exponent)} AS exponent",
        f"pow(share, exponent) / {literal(best.scale)} AS weight",
        f"bigint(round(weight * {literal(budget)})) AS quota",
    )


def _bisect_exponent(
    shares: DataFrame, flattening: float, max_upsampling: float
) -> Row:
    """Find the smallest exponent that stays within the target entropy and the upsampling limit.

    Entropy and upsampling both decrease as the exponent grows, and both constraints hold at 1.
    """
    steps = 2**HALVINGS_PER_PASS
    low, high, target = 0.0, 1.0, None
    for _ in range(BISECTION_PASSES):
        trials = _evaluate_exponents(
            shares, [low + (high - low) * k / steps for k in range(steps + 1)]
        )
        if target is None:
            target = (
                flattening * trials[0].entropy + (1 - flattening) * trials[-1].entropy
            )
        feasible = (
            t
            for t in trials
            if t.entropy <= target + _ROUNDING_TOLERANCE and t.boost <= max_upsampling
        )
        best = next(feasible, trials[-1])
        if best is trials[0]:
            break
        low, high = best.exponent - (high - low) / steps, best.exponent
    return best


def _evaluate_exponents(shares: DataFrame, exponents: Sequence[float]) -> list[Row]:
    """Return the normalizer (`scale`), `entropy` and maximum upsampling (`boost`) per exponent."""
    return sorted(
        shares.selectExpr("share", f"explode({array_of(exponents)}) AS exponent")
        .selectExpr("*", "pow(share, exponent) AS raw")
        .groupBy("exponent")
        .agg(
            *exprs(
                "sum(raw) AS scale",
                "ln(sum(raw)) - sum(raw * ln(raw)) / sum(raw) AS entropy",
                "max(raw / share) / sum(raw) AS boost",
            )
        )
        .collect()
    )


def _permute_blocks(blocks: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return each block and epoch within quota, with its `start` offset in the source's stream."""
    epoch_blocks = (
        lookup_join(blocks, quotas.where("quota > 0"), ["origin"], spread_by="block")
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) DIV source_tokens))) AS epoch"
        )
        .selectExpr("*", f"xxhash64({seed}, origin, epoch, block) AS turn")
    )
    return (
        add_running_totals(
            epoch_blocks, ["origin"], ["epoch", "turn", "block"], ["tokens"]
        )
        .selectExpr("*", "tokens_so_far - tokens AS start")
        .where("start < quota")
        .select("origin", "block", "epoch", "start", "quota", "weight", "exponent")
    )
