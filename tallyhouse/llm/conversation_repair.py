"""Repair conversations with missing, blank, duplicate, truncated or mislabelled turns, and audit every edit.

Spark detects the faults and encodes the rows as signatures. Only the signatures are sent to Python, where the
conversations in a batch share one grammar (`role_edits`), and Spark applies the returned edits. A typical conversation
is shuffled once. A long one is split into parts of bounded size that run in separate tasks; the product of the parts'
transfer matrices determines each part's start and end states, so the result is the same as without splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, posexplode

from tallyhouse.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    cols,
    first_label,
    over,
    named_struct,
)
from tallyhouse.operators.joins import semi_join, lookup_join, union_by_name, anti_join
from tallyhouse.operators.nested import with_columns_evaluated_once
from tallyhouse.operators.sequences import apply_skew_aware_window
from tallyhouse.sources.scratch import stage

from .corpus import CLEAN_TEXT_EXPR, read_table
from .role_edits import (
    OUTSIDE,
    Edit,
    EditCosts,
    GrammarRepairSolver,
    audit_of,
    find_boundary_states,
)
from .tasks import Columns, map_partitions, ship_package, slice_by_budget

ROWS_PER_PART = 1024
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_SYMBOLS_PER_GRAMMAR = 1 << 17
# When sizing a part, each row counts as 1, plus 1 for every 4 KB of text.
_ROW_WEIGHT = "(1 + octet_length(text) DIV 4096)"
_LAST_CHARACTER = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_FAULT_CONDITIONS = {
    "blank": "last = ''",
    "duplicate": "copy > 1 OR in_earlier_part",
    "truncated": "last NOT IN ('.', '!', '?')",
}
_STEP_TYPE = pa.struct(
    [("edit", pa.string()), ("row", pa.int32()), ("role", pa.string())]
)
_PLAN_TYPE = pa.struct(
    [("cost", pa.int64()), ("audit", pa.string()), ("steps", pa.list_(_STEP_TYPE))]
)
_BOUNDARIES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _with_signatures(df: DataFrame) -> DataFrame:
    """Return one row per part with its sorted `rows`, their faults and its `signature`, without an extra shuffle."""
    occurrence_expr = f"row_number() {over(['conv_id', 'part', 'role', 'text'], ['turn IS NOT NULL', 'turn'])}"
    annotated_df = df.select(*cols("*", copy=occurrence_expr, last=_LAST_CHARACTER))
    row_struct = named_struct(
        turn="turn",
        role="role",
        text="text",
        copy="copy",
        fault=first_label(_FAULT_CONDITIONS, ""),
        initial="IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')",
    )
    parts_df = annotated_df.groupBy("conv_id", "part", "is_last").agg(
        *cols(rows=f"sort_array(collect_list({row_struct}))")
    )
    symbol_expr = "CASE r.fault WHEN '' THEN r.initial WHEN 'truncated' THEN upper(r.initial) ELSE 'x' END"
    return with_columns_evaluated_once(
        parts_df,
        signature=f"array_join(transform(rows, r -> {symbol_expr}), '') || IF(is_last, '$', '')",
    )


def _solve_distinct_queries(
    queries: list[tuple], costs: EditCosts, solve_fn: Callable, result_type: pa.DataType
) -> pa.Array:
    """Solve each distinct query once, sharing one grammar per batch. The first element of a query is its signature."""
    index_by_query = {query: i for i, query in enumerate(dict.fromkeys(queries))}
    distinct_queries = list(index_by_query)
    results = []
    for batch_slice in slice_by_budget(
        np.array([len(query[0]) for query in distinct_queries]), _SYMBOLS_PER_GRAMMAR
    ):
        solver = GrammarRepairSolver(
            (query[0] for query in distinct_queries[batch_slice]), costs
        )
        batch_results = (
            solve_fn(solver, i, *query[1:])
            for i, query in enumerate(distinct_queries[batch_slice])
        )
        results.append(pa.array(batch_results, result_type))
    return pa.concat_arrays(results).take([index_by_query[query] for query in queries])


def _steps(edits: list[Edit]) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield the edit code, source row index (None if inserted) and new role (if any) of each output turn."""
    row_index = 0
    for edit in edits:
        if edit.initial != "D":
            yield edit.initial, None if edit.initial == "I" else row_index, edit.role
        row_index += edit.initial != "I"


def _edit_plan_column(costs: EditCosts) -> Column:
    def build_plan(solver: GrammarRepairSolver, *query_args: int) -> tuple:
        cost, edits = solver.cheapest(*query_args)
        return cost, audit_of(edits), list(_steps(edits))

    @arrow_udf(
        "cost BIGINT, audit STRING, steps ARRAY<STRUCT<edit: STRING, row: INT, role: STRING>>"
    )
    def plan_edits(signatures: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return _solve_distinct_queries(
            list(zip(signatures.to_pylist(), starts.to_pylist(), ends.to_pylist())),
            costs,
            build_plan,
            _PLAN_TYPE,
        )

    return plan_edits("signature", "start", "end")


def _repair_parts(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Count and repair the faults in each part. The `before` column holds the previous part's last row, if any."""
    turn_numbers_expr = (
        "array_distinct(array_compact(array_append(rows.turn, before.turn)))"
    )
    initials_expr = "concat_ws('', before.initial, rows.initial)"
    planned_df = parts_df.select(
        *cols("*", numbers=turn_numbers_expr, initials=initials_expr),
        _edit_plan_column(costs).alias("plan"),
    )
    turn_struct = named_struct(
        role="coalesce(step.role, get(rows, step.row).role)",
        text="coalesce(get(rows, step.row).text, '')",
        edit="step.edit",
        source_turn="get(rows, step.row).turn",
    )
    return planned_df.select(
        *cols(
            "conv_id",
            "part",
            "is_whole",
            gaps="coalesce(array_max(numbers) - array_min(numbers) - (size(numbers) - 1), 0)",
            **{
                fault: f"bigint(size(rows) - size(array_remove(rows.fault, '{fault}')))"
                for fault in _FAULT_CONDITIONS
            },
            illegal="bigint(length(initials) - 1 - regexp_count(initials, '[sa](?=u)|u(?=a)'))",
            cost="plan.cost",
            audit="plan.audit",
            turns=f"transform(plan.steps, step -> {turn_struct})",
        )
    )


def _split_into_parts(df: DataFrame, part_rows: int) -> DataFrame:
    """Assign part numbers to the rows of long conversations.

    Range partitioning spreads each conversation across tasks, and identical rows are collapsed into bounded groups.
    """
    max_group_size = f"greatest({part_rows} DIV {_ROW_WEIGHT}, 1)"
    row_counts_df = df.groupBy(*df.columns).count()
    groups_df = row_counts_df.select(
        *cols("*", f"explode(sequence(count, 1, -{max_group_size})) AS remaining")
    )
    partitioned_df = groups_df.repartitionByRange(
        *cols("conv_id", "turn", "role", "left(text, 256)")
    )
    group_size = f"least(remaining, {max_group_size})"
    cumulative_df = apply_skew_aware_window(
        stage(
            partitioned_df.select(
                *cols(*df.columns, copies=group_size, range="spark_partition_id()")
            )
        ),
        ["conv_id"],
        ["turn IS NOT NULL", "turn", "role", "text", "copies"],
        "range",
        running={"through": f"copies * {_ROW_WEIGHT}"},
        totals={"size": f"copies * {_ROW_WEIGHT}"},
        largest_whole_key=0,
    )
    part_expr, last_part_expr = (
        f"({weight_col} - 1) DIV {part_rows}" for weight_col in ("through", "size")
    )
    split_df = stage(
        cumulative_df.select(
            *cols(
                "*",
                part=part_expr,
                is_last=f"{part_expr} = {last_part_expr}",
                digest="unhex(sha2(text, 256))",
            )
        )
    )
    dedup_keys = ["conv_id", "role", "digest"]
    cross_part_duplicates_df = (
        split_df.groupBy(*dedup_keys)
        .agg(*cols(first="min(part)", last="max(part)"))
        .filter("first < last")
    )
    joined_df = lookup_join(
        split_df, cross_part_duplicates_df, dedup_keys, nulls_match=True
    ).repartition("conv_id", "part")
    exploded_df = joined_df.selectExpr("*", "explode(sequence(1, copies))")
    return exploded_df.select(
        *cols(
            *df.columns,
            "part",
            "is_last",
            in_earlier_part="coalesce(first < part, false)",
        )
    )


def _with_boundary_states(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the `start` and `end` states to the parts of long conversations, using only one transfer matrix per part."""

    @arrow_udf("ARRAY<BIGINT>")
    def compute_transfer_matrix(signatures: pa.Array) -> pa.Array:
        return _solve_distinct_queries(
            list(zip(signatures.to_pylist())),
            costs,
            GrammarRepairSolver.matrix,
            pa.list_(pa.int64()),
        )

    @arrow_udf("ARRAY<STRUCT<start: INT, end: INT>>")
    def compute_boundaries(matrix_chains: pa.Array) -> pa.Array:
        state_sequences = (
            find_boundary_states(chain.values.flatten().to_numpy())
            for chain in matrix_chains
        )
        return pa.array(
            [list(pairwise(states)) for states in state_sequences], _BOUNDARIES_TYPE
        )

    last_row_struct = named_struct(
        turn="element_at(rows.turn, -1)", initial="element_at(rows.initial, -1)"
    )
    matrices_df = parts_df.select(
        *cols("conv_id", "part", last=last_row_struct),
        compute_transfer_matrix("signature").alias("matrix"),
    )
    chains_df = matrices_df.groupBy("conv_id").agg(
        *cols(chain="sort_array(collect_list(struct(part, last, matrix)))")
    )
    exploded_df = chains_df.select(
        "*", posexplode(compute_boundaries("chain.matrix")).alias("at", "border")
    )
    boundaries_df = exploded_df.selectExpr(
        "conv_id",
        "border.*",
        "chain[at].part AS part",
        "get(chain, at - 1).last AS before",
    )
    return lookup_join(parts_df, boundaries_df, ["conv_id", "part"], nulls_match=True)


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = ROWS_PER_PART
) -> DataFrame:
    """Return the minimum-cost repair of each conversation, as one row per `conv_id` and `part`.

    Most conversations fit in a single part and have `is_whole` set.

    A row's fault is the first that applies: blank (only ASCII whitespace), duplicate (same role and text as an earlier
    row) or truncated (does not end in . ! or ?). Blank and duplicate rows are deleted. Other rows are kept, relabelled
    or deleted, and empty turns are inserted, so that the role initials match `(s?(ua)+)?`. Cost ties are broken by the
    smallest `audit`, the string of edit initials. `turns` holds the repaired turns. The counts can be summed across
    parts: `gaps` in the turn numbers, the three faults, `illegal` role transitions, and `cost`.

    Rows are ordered by `turn` (nulls first), then role and text, and a repeated row counts as a duplicate. A null role
    or text is treated as empty, texts are never truncated, and rows with a null conv_id form one conversation. Extra
    columns are ignored regardless of name, and empty input returns no rows. `part_rows` only affects how conversations
    are split into parts.
    """
    ship_package(turns_df.sparkSession)
    clean_df = turns_df.select(
        *cols(
            "conv_id",
            turn="bigint(turn)",
            role="coalesce(make_valid_utf8(role), '')",
            text=CLEAN_TEXT_EXPR,
        )
    )
    sizes_df = clean_df.groupBy("conv_id").agg(*cols(size=f"sum({_ROW_WEIGHT})"))
    long_ids_df = stage(sizes_df.filter(f"size > {part_rows}"))
    short_df = anti_join(clean_df, long_ids_df, "conv_id").repartition("conv_id")
    short_df = short_df.select(
        *cols("*", part="0L", is_last="true", in_earlier_part="false")
    )
    default_boundary_cols = cols(
        start=str(OUTSIDE),
        end=str(OUTSIDE),
        before="CAST(NULL AS STRUCT<turn: BIGINT, initial: STRING>)",
    )
    repaired_short_df = _repair_parts(
        _with_signatures(short_df).select(
            *cols("*", is_whole="true"), *default_boundary_cols
        ),
        costs,
    )
    if long_ids_df.isEmpty():
        return repaired_short_df
    parts_df = stage(
        _with_signatures(
            _split_into_parts(semi_join(clean_df, long_ids_df, "conv_id"), part_rows)
        )
    )
    return union_by_name(
        repaired_short_df,
        _repair_parts(
            _with_boundary_states(parts_df, costs).select(*cols("*", is_whole="false")),
            costs,
        ),
    )


def explode_repaired_turns(parts_df: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into one row per turn.

    The columns are `conv_id`, `turn` (zero-based), `role`, `text`, `edit` and `source_turn`.
    """
    split_df = parts_df.filter("NOT is_whole")
    turn_offset_expr = f"coalesce(sum(size(turns)) {over(['conv_id'], ['part'], FRAME_BEFORE_CURRENT_ROW)}, 0)"
    with_offsets_df = lookup_join(
        split_df,
        split_df.select(*cols("conv_id", "part", earlier=turn_offset_expr)),
        ["conv_id", "part"],
        nulls_match=True,
    )
    all_parts_df = union_by_name(
        parts_df.filter("is_whole").selectExpr("*", "0L AS earlier"), with_offsets_df
    )
    return all_parts_df.selectExpr("*", "posexplode(turns)").selectExpr(
        "conv_id", "earlier + pos AS turn", "col.*"
    )


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            sha256(),
            b"",
        )
        for part in conv_parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            audits.append(part["audit"])
            if part["written"]:
                digest.update(separator + part["written"].encode())
                separator = b"\n"
        row = {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield {name: [value] for name, value in row.items()}


def build_repair_report(
    parts_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of `repair_conversations` into one row per conversation.

    Each row has the counts, the `audit`, and `repaired_sha256`, the digest of the conversation's `role:text` lines.
    A `conv_id` in `expected_df` that has no rows gets zero counts, an empty audit and the digest of the empty string.
    Partial digests cannot be merged, so the parts of a long conversation are streamed through one task in order.
    """
    transcript_expr = (
        "array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\\n')"
    )
    transcripts_df = parts_df.select(
        *cols(
            "conv_id",
            "part",
            "is_whole",
            *COUNT_COLUMNS,
            "audit",
            written=transcript_expr,
        )
    )
    single_part_df = transcripts_df.filter("is_whole").select(
        *cols("conv_id", *COUNT_COLUMNS, "audit", repaired_sha256="sha2(written, 256)")
    )
    sorted_parts_df = (
        transcripts_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    report_df = union_by_name(
        single_part_df,
        map_partitions(
            sorted_parts_df,
            _merge_parts,
            ", ".join(map(" ".join, single_part_df.dtypes)),
        ),
    )
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.selectExpr("conv_id AS expected_id").distinct()
    return report_df.join(
        expected_ids_df, expr("conv_id <=> expected_id"), "full"
    ).select(
        *cols(
            conv_id="coalesce(conv_id, expected_id)",
            **{name: f"coalesce({name}, 0)" for name in COUNT_COLUMNS},
            audit="coalesce(audit, '')",
            repaired_sha256="coalesce(repaired_sha256, sha2('', 256))",
        )
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the structure of every conversation and return each turn with the edit that produced it."""
    return explode_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )
