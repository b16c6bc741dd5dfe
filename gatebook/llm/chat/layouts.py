"""Detect a record's layout from its schema fingerprint and map the record to turns.

A record's schema is the set of its field paths, such as ``messages[].role``, and its fingerprint
is the hash of that set. Each fingerprint is matched against the declared layouts once, and all
records with that fingerprint are then converted with the same mapping.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    isnull,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from gatebook.llm.arrays import Batches, slice_batches
from gatebook.llm.frames import store
from gatebook.operators.joins import HotKeys, skew_join
from gatebook.operators.numbering import number_rows

TURNS_DDL = "array<struct<role: string, text: string>>"
TURNS_ARROW_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
TURNS_PER_PART = 256
_FINGERPRINT_CACHE_SIZE = 10_000


@dataclass(frozen=True)
class Turn:
    """Mapping for one turn, whose text joins the non-empty values at ``texts`` with blank lines.

    The role is either constant or read from the path ``role_from``. An ``optional`` turn is skipped
    when it has no text and is not required for a layout to match.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_from: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        return {*self.texts, self.role_from} - {None}

    def fits(self, paths: set[str]) -> bool:
        identifying_paths = [self.role_from] if self.role_from else self.texts
        return self.optional or not paths.isdisjoint(identifying_paths)

    def read(self, node: object) -> Iterator[tuple[str, str]]:
        text = "\n\n".join(
            value for path in self.texts for value in _values(node, path) if value
        )
        if text or not self.optional:
            yield (
                "".join(_values(node, self.role_from)) if self.role_from else self.role
            ), text


@dataclass(frozen=True)
class Each:
    """Apply ``turns`` to each element of the list at ``path``, with paths relative to the element."""

    path: str
    turns: tuple[Turn, ...]
    optional: bool = False

    def paths(self) -> set[str]:
        return {f"{self.path}[].{path}" for turn in self.turns for path in turn.paths()}

    def fits(self, paths: set[str]) -> bool:
        relative_paths = {
            path.removeprefix(f"{self.path}[].") for path in paths & self.paths()
        }
        return self.optional or all(turn.fits(relative_paths) for turn in self.turns)

    def read(self, node: object) -> Iterator[tuple[str, str]]:
        for element in _get_nodes_at_path(node, f"{self.path}[]"):
            for turn in self.turns:
                yield from turn.read(element)


@dataclass(frozen=True)
class Layout:
    """A declarative mapping: ordered steps that extract a record's turns, plus role aliases."""

    name: str
    steps: tuple[Turn | Each, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def coverage(self, paths: set[str]) -> int:
        """Count the schema paths this layout reads, or return 0 if a required path is missing."""
        if not all(step.fits(paths) for step in self.steps):
            return 0
        return len(paths & set().union(*(step.paths() for step in self.steps)))

    def read(self, record: object) -> list[tuple[str, str]]:
        turns = (turn for step in self.steps for turn in step.read(record))
        return [(self.roles.get(role, role), text) for role, text in turns]


_SYSTEM_TURN = Turn(("system", "system_prompt"), "system", optional=True)
_EXCHANGE_TURNS = (
    Turn(("user", "human"), "user"),
    Turn(("assistant", "bot"), "assistant"),
)

LAYOUTS = (
    Layout(
        "messages",
        (
            _SYSTEM_TURN,
            Each("messages", (Turn(("content", "content[].text"), role_from="role"),)),
        ),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, Each("conversations", (Turn(("value",), role_from="from"),))),
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "parts",
        (_SYSTEM_TURN, Each("contents", (Turn(("parts[].text",), role_from="role"),))),
        roles={"model": "assistant"},
    ),
    Layout("turns", (Each("turns", (Turn(("text",), role_from="role"),)),)),
    Layout("exchanges", (_SYSTEM_TURN, Each("dialog", _EXCHANGE_TURNS))),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Each("history", _EXCHANGE_TURNS, optional=True),
            Turn(("instruction", "input", "context"), "user"),
            Turn(("output", "response"), "assistant"),
        ),
    ),
    Layout(
        "prompt",
        (
            _SYSTEM_TURN,
            Turn(("prompt",), "user"),
            Turn(("completion", "response"), "assistant"),
        ),
    ),
    Layout(
        "question",
        (
            _SYSTEM_TURN,
            Turn(("context", "question"), "user"),
            Turn(("answer", "response"), "assistant"),
        ),
    ),
)


def canonical_turns(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Convert ``(conv_id, part, record)`` to ``(conv_id, part, fingerprint, paths, layout, turns)``.

    ``record`` is a JSON string, and ``part`` orders the records within a conversation. Each
    fingerprint uses its ``pinned`` layout if it has one, otherwise the layout that covers the most
    of its paths. Ties go to the first layout.

    Each input row produces one output row, including duplicates and rows with null ids. Null fields
    are treated as absent, and a missing text or role becomes an empty string. Records that are
    null, are invalid JSON or match no layout get a null ``layout`` and null ``turns``. Other columns
    are ignored. Empty input returns no rows.
    """
    records_df = records_df.selectExpr(
        "bigint(conv_id)", "bigint(part)", "string(record)"
    )
    convert = partial(
        _convert_batches, layouts=tuple(layouts), pinned=dict(pinned or {})
    )
    metadata_ddl = "fingerprint string, paths array<string>, layout string"
    return records_df.mapInArrow(
        convert, f"conv_id long, part long, {metadata_ddl}, turns {TURNS_DDL}"
    )


def layout_census(converted_df: DataFrame) -> DataFrame:
    """Return ``(fingerprint, paths, layout, n_records)``. A null layout marks an unmapped schema."""
    return converted_df.groupBy("fingerprint", "paths", "layout").agg(
        count("*").alias("n_records")
    )


def gather_turns(df: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate per-turn ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, turns)``.

    Conversations are split into parts of ``part_turns`` turns, numbered from 0, so that no
    conversation has to fit in a single task. Turns are ordered by ``turn`` with nulls last, then by
    role and text. Duplicate rows are kept. A null role or text becomes an empty string, and rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns
    no rows.
    """
    single_part_df, multi_part_df = gather_by_length(df, part_turns)
    return single_part_df.unionByName(multi_part_df)


def gather_by_length(
    df: DataFrame, part_turns: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame]:
    """Return the ``gather_turns`` output split into single-part and multi-part conversations.

    Long conversations are detected from the id column alone. Only their turns need distributed row
    numbering; all other text is shuffled once.
    """
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    turns_df = df.selectExpr("conv_id", "turn", *string_exprs)
    sizes_df = turns_df.groupBy("conv_id").agg(count("*").alias("size"))
    long_ids_df = store(sizes_df.filter(col("size") > part_turns), "long-conversations")
    if long_ids_df.isEmpty():
        single_part_df = _group_turns_into_parts(turns_df, "0L")
        return single_part_df, single_part_df.limit(0)

    hot_keys = HotKeys(long_ids_df, ["conv_id"], weight="size")
    short_df, long_df = (
        skew_join(turns_df, long_ids_df, ["conv_id"], how, hot=hot_keys, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    long_df = long_df.withColumn("origin", spark_partition_id())
    sort_keys = [asc_nulls_last("turn"), "role", "text", "origin"]
    numbered_df = number_rows(long_df, sort_keys, "place", group=["conv_id"])
    return _group_turns_into_parts(short_df, "0L"), _group_turns_into_parts(
        numbered_df, f"(place - 1) div {part_turns}"
    )


def _group_turns_into_parts(turns_df: DataFrame, part_expr: str) -> DataFrame:
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    turns_col = transform(
        sorted_turns, lambda turn: struct(turn["role"], turn["text"])
    ).cast(TURNS_DDL)
    grouped = turns_df.withColumn("part", expr(part_expr)).groupBy("conv_id", "part")
    return grouped.agg(turns_col.alias("turns"))


def get_field_paths(node: object, path: str = "") -> set[str]:
    """Return the paths of all non-null leaf values. Elements of a list share the same path."""
    if isinstance(node, dict):
        children = (
            (value, f"{path}.{key}" if path else key) for key, value in node.items()
        )
    elif isinstance(node, list):
        children = ((value, f"{path}[]") for value in node)
    else:
        return set() if node is None else {_replace_lone_surrogates(path)}
    return set().union(*(get_field_paths(*child) for child in children))


def compute_schema_fingerprint(paths: set[str]) -> str:
    return hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[:32]


def _get_nodes_at_path(root: object, path: str) -> list:
    nodes = [root]
    for segment in path.split("."):
        key = segment.removesuffix("[]")
        nodes = [node[key] for node in nodes if isinstance(node, dict) and key in node]
        if key != segment:
            nodes = [
                element for node in nodes if isinstance(node, list) for element in node
            ]
    return [node for node in nodes if node is not None]


def _values(root: object, path: str) -> list[str]:
    values = (
        node
        for node in _get_nodes_at_path(root, path)
        if not isinstance(node, (dict, list))
    )
    return [
        _replace_lone_surrogates(value) if isinstance(value, str) else json.dumps(value)
        for value in values
    ]


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode, with question marks."""
    return text.encode(errors="replace").decode()


def _parse_json_record(text: str | None) -> tuple[object, set[str]]:
    try:
        record = json.loads(text or "null")
        return record, get_field_paths(record)
    except (RecursionError, ValueError):
        return None, set()


def _convert_batches(
    batches: Batches, layouts: tuple[Layout, ...], pinned: dict[str, Layout]
) -> Batches:
    layout_cache = dict(pinned)
    for batch in slice_batches(batches, "record"):
        if len(layout_cache) > len(pinned) + _FINGERPRINT_CACHE_SIZE:
            layout_cache = dict(pinned)
        rows = []
        for record, paths in map(_parse_json_record, batch["record"].to_pylist()):
            fingerprint = compute_schema_fingerprint(paths)
            if fingerprint not in layout_cache:
                candidates = [layout for layout in layouts if layout.coverage(paths)]
                layout_cache[fingerprint] = max(
                    candidates, key=lambda x: x.coverage(paths), default=None
                )
            layout = layout_cache[fingerprint]
            name_and_turns = (
                (layout.name, layout.read(record)) if layout else (None, None)
            )
            rows.append((fingerprint, sorted(paths), *name_and_turns))
        fingerprints, schemas, layout_names, turns = zip(*rows)
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "fingerprint": fingerprints,
                "paths": pa.array(schemas, pa.list_(pa.string())),
                "layout": pa.array(layout_names, pa.string()),
                "turns": pa.array(turns, TURNS_ARROW_TYPE),
            }
        )
