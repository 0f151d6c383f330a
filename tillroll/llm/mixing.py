"""Mix sources to target weights by choosing how often each document is taken."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import fresh_name, numbered, row_numbers, stored
from tillroll.operators import global_row_number

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Documents rounded together, and documents of a source that are ordered together.
BLOCK = 64
SLOT = 64 * BLOCK


def _targets(totals: DataFrame, weights: tuple[float, ...], max_copies: float) -> DataFrame:
    """`totals` (source, source_size) with the size each source should have.

    Sources by code point, null last, take the weights in turn and share the
    whole size by them.  A target stops at `max_copies` times its source; the
    excess goes to the others by weight.  All open targets are their weight
    times one level, which rises until no further source is full.
    """
    ranked = global_row_number(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(max_copies)).alias("most")), "mix")
    level, whole = 0.0, ranked.agg(F.sum("source_size")).first()[0] or 0
    while whole:
        full = F.col("most") <= F.col("weight") * level
        capped, free = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        higher = (whole - (capped or 0.0)) / free
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.withColumn("target", F.least("most", F.col("weight") * level)).drop("weight", "most")


def _let(value: Column, body) -> Column:
    """`body` of `value`, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _round_block(units: Column, last: bool) -> Column:
    """Round the chances of a block of units so that one at most stays open.

    Units are (size, chance, luck, ...) from large to small.  Each unit is paired
    with the pool of the smaller ones that follow.  Words move between the two,
    up or down by luck, until the unit or the pool is integral; in expectation
    no chance changes, and the words of the block never do.  The pool's chances
    all change by the same linear map (scale, shift), so a step costs the same
    whatever its length.  In the `last` block of a source a unit that only one
    direction can settle takes that direction, so what stays open is small.
    """
    double = lambda v: F.lit(v).cast("double")

    def step(state: Column, unit: Column) -> Column:
        chance = state.scale * unit.chance + state["shift"]

        def pair(x: Column) -> Column:
            # p: the unit's chance; held: words the pool can give; room: words it can take.
            held = F.greatest(double(0), state.held - x * unit.size)
            room = F.greatest(double(0), state.room - (1 - x) * unit.size)
            return F.struct(x.alias("p"), held.alias("held"), room.alias("room"),
                            F.least((1 - x) * unit.size, held).alias("up"), F.least(x * unit.size, room).alias("down"))

        def move(m: Column) -> Column:
            rise = unit.luck * (m.up + m.down) < m.down
            if last:
                can_rise, can_fall = m.up >= (1 - m.p) * unit.size, m.down >= m.p * unit.size
                rise = F.when(can_rise == can_fall, rise).otherwise(can_rise)
            amount = F.when(rise, m.up).otherwise(-m.down)
            return F.struct(m.p.alias("p"), m.held.alias("held"), m.room.alias("room"), amount.alias("amount"))

        def settle(m: Column) -> Column:
            p = m.p + m.amount / unit.size
            p = F.when(p < 1e-9, double(0)).when(p > 1 - 1e-9, double(1)).otherwise(p)
            # Giving words scales the pool's chances towards 0, taking them towards 1.
            factor = F.when(m.amount > 0, 1 - m.amount / m.held).when(m.amount < 0, 1 + m.amount / m.room).otherwise(double(1))
            shift = state["shift"] * factor + F.when(m.amount < 0, 1 - factor).otherwise(double(0))
            return F.struct(
                (state.scale * factor).alias("scale"), shift.alias("shift"),
                F.greatest(double(0), m.held - m.amount).alias("held"), F.greatest(double(0), m.room + m.amount).alias("room"),
                F.concat(state.out, F.array(p)).alias("out"),
            )

        snapped = F.when(chance < 1e-9, double(0)).when(chance > 1 - 1e-9, double(1)).otherwise(chance)
        return _let(snapped, lambda x: _let(pair(x), lambda m: _let(move(m), settle)))

    total = lambda part: F.aggregate(units, double(0), lambda s, u: s + part(u) * u.size)
    start = F.struct(
        double(1).alias("scale"), double(0).alias("shift"), total(lambda u: u.chance).alias("held"),
        total(lambda u: 1 - u.chance).alias("room"), F.array().cast("array<double>").alias("out"),
    )
    return F.aggregate(units, start, step, lambda s: s.out)


def mix(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
    weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 42, row: str | None = None,
) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    A document's size is its number of words.  Every document of a source has
    the same expected copies, target / source size, but for the last BLOCK or fewer
    of a source: there nearness to the target goes first.  The whole part is certain;
    the rest is rounded by dependent rounding, block by block, and what each
    block leaves open meets in new blocks, until one document per source is
    left.  So the words taken miss a source's target by less than the size of
    one document, as a rule a small one.  Equal inputs and seeds give equal mixes.

    Returns row (its number, that in the column `row` if given), doc_id, size,
    source_size, target, copies and taken (copies x size).  Documents without
    words, null texts included, are taken 0 times.  A null source is a source; an empty table gives no rows.
    """
    rows = stored(
        docs.select(row_numbers(row).alias("row"), F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                    F.col(f"`{source}`").cast("string").alias("source"), F.col(f"`{text}`").alias("text"))
        .select("row", "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix",
    )
    targets = _targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate + 1e-9)
    units = rows.join(targets.withColumnsRenamed({"source": "s"}), F.col("source").eqNullSafe(F.col("s"))).select(
        "row", "doc_id", "source", "size", "source_size", "target", F.least(whole, F.lit(max_copies)).cast("long").alias("sure"),
        F.greatest(F.lit(0.0), rate - whole).alias("chance"),
    )
    fixed = (F.col("size") == 0) | (F.col("chance") < 1e-9)
    units = stored(units, "mix")
    done = [units.where(fixed).withColumn("chance", F.lit(0.0))]
    now, turn = units.where(~fixed), 0
    largest = now.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    while largest > 1:
        # Slots hold about SLOT documents of a source; each is cut into blocks of
        # at most BLOCK, so no source and no repeated id gathers in one place.
        slots = max(1, math.ceil(largest / SLOT))
        luck = lambda i: F.pmod(F.xxhash64("doc_id", "size", F.lit(seed), F.lit(turn), F.lit(i)), F.lit(1 << 40))
        slotted = now.withColumn("luck", luck(0) / float(1 << 40)).withColumn("slot", luck(1) % slots)
        chunked = slotted.withColumn("block", F.expr(
            f"(row_number() OVER (PARTITION BY source, slot ORDER BY luck, doc_id, size, row) - 1) DIV {BLOCK}"))
        fields = ["size", "chance", "luck", "doc_id", "row", "sure", "source_size", "target"]
        blocks = chunked.groupBy("source", "slot", "block").agg(
            F.reverse(F.array_sort(F.collect_list(F.struct(*fields)))).alias("units"))
        rounded = stored(
            blocks.select("source", F.inline(F.arrays_zip("units", _round_block(F.col("units"), largest <= BLOCK).alias("rounded"))))
            .select("source", *[F.col(f"units.{f}") for f in fields if f not in ("chance", "luck")], F.col("rounded").alias("chance")),
            "mix",
        )
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(rounded.where(~open_))
        now, turn = rounded.where(open_), turn + 1
        largest = now.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    # The last open document of each source is taken by its remaining chance.
    last = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed), F.lit(-1)), F.lit(1 << 40)) / float(1 << 40)
    done.append(now.withColumn("chance", F.when(last < F.col("chance"), 1.0).otherwise(0.0)))
    columns = ["row", "doc_id", "size", "source_size", "target", (F.col("sure") + F.col("chance").cast("long")).alias("copies")]
    result = done[0].select(*columns)
    for part in done[1:]:
        result = result.union(part.select(*columns))
    return result.withColumn("taken", F.col("copies") * F.col("size"))


def mixed(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", **how) -> DataFrame:
    """The mix itself: each row of `docs` as often as it is taken, columns unchanged."""
    row, times = fresh_name(docs, "_row"), fresh_name(docs, "_copies")
    rows = numbered(docs, row, "mix")
    copies = mix(rows, text, doc_id, source, row=row, **how).where("copies > 0").select(F.col("row").alias(row), F.col("copies").alias(times))
    out = rows.join(copies, row)
    return out.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*[F.col(f"`{c}`") for c in docs.columns])
