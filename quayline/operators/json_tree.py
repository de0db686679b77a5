"""Flatten nested JSON of any depth into one row per value, in a single pass without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.json_text import as_array, as_object

# Number of levels below the top that are exploded by generators, which Spark compiles. Deeper
# levels are expanded by a per-row loop, which has no depth limit but is three times as slow.
_COMPILED_LEVELS = 3


@dataclass(frozen=True)
class JsonTreeWalker:
    """Flattens JSON documents into field paths and values.

    An object whose only key is one of ``tags`` is a leaf. Array elements append ``.0``, ``.1``
    and so on to the path if ``with_positions`` is set, and ``[]`` otherwise.
    """

    tags: Sequence[str]
    with_positions: bool

    def values(self, df: DataFrame, document_column: str) -> DataFrame:
        """Explode a column of variant objects into one row for each value below the root.

        Each row has a ``field_path`` and a ``kind``: ``object``, ``array``, a tag, or null for a
        scalar. The variant ``value`` holds the scalar or the tag's content.
        """
        passthrough_columns = [name for name in df.columns if name != document_column]
        nodes_df = df.select(
            *passthrough_columns,
            F.explode(as_object(F.col(document_column))).alias("field_path", "value"),
            F.lit(None).cast("string").alias("kind"),
            F.lit(True).alias("is_new"),
        )
        for _ in range(_COMPILED_LEVELS):
            nodes_df = self._with_children(
                self._classified(nodes_df), passthrough_columns
            )
        node = F.struct("field_path", "value")
        subtree_nodes = F.when(F.col("is_new"), self._with_descendants(node)).otherwise(
            F.array(node)
        )
        nodes_df = nodes_df.select(
            *passthrough_columns, F.inline(subtree_nodes), "kind", "is_new"
        )
        return self._classified(nodes_df).select(
            *passthrough_columns, "field_path", "kind", "value"
        )

    def _tag(self, members: Column) -> Column:
        only_key = F.when(F.size(members) == 1, F.map_keys(members)[0])
        return F.when(only_key.isin(*self.tags), only_key)

    def _child_path(self, path: Column, key: Column, position: Column) -> Column:
        array_suffix = (
            F.concat(F.lit("."), position) if self.with_positions else F.lit("[]")
        )
        return F.concat(path, F.coalesce(F.concat(F.lit("."), key), array_suffix))

    def _classified(self, nodes_df: DataFrame) -> DataFrame:
        """Set ``kind`` on new nodes and extract their ``keys`` and ``children``."""
        value = F.col("value")
        members = F.col("members")
        items = F.col("items")
        tag = self._tag(members)
        container_kind = F.when(members.isNotNull(), "object").when(
            items.isNotNull(), "array"
        )
        new_value = F.when(F.col("is_new"), value)
        parsed_df = nodes_df.withColumns(
            {"members": as_object(new_value), "items": as_array(new_value)}
        )
        return parsed_df.withColumns(
            {
                "kind": F.coalesce("kind", tag, container_kind),
                "value": F.when(container_kind.isNull(), value).otherwise(
                    F.try_element_at(members, tag)
                ),
                "keys": F.map_keys(members),
                "children": F.when(
                    tag.isNull(), F.coalesce(F.map_values(members), items)
                ),
            }
        )

    def _with_children(
        self, nodes_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        value_and_children = F.concat(
            F.array("value"), F.coalesce("children", F.array())
        )
        path = F.col("field_path")
        position = F.col("pos") - 1
        is_child = position >= 0
        child_path = self._child_path(path, F.get("keys", position), position)
        return nodes_df.select(
            *passthrough_columns, path, "kind", "keys", F.posexplode(value_and_children)
        ).select(
            *passthrough_columns,
            F.when(is_child, child_path).otherwise(path).alias("field_path"),
            F.col("col").alias("value"),
            F.when(~is_child, F.col("kind")).alias("kind"),
            is_child.alias("is_new"),
        )

    def _with_descendants(self, node: Column) -> Column:
        def get_children(parent: Column) -> Column:
            members = as_object(parent["value"])
            items = as_array(parent["value"])
            object_entries = F.when(self._tag(members).isNull(), F.map_entries(members))

            def build_child(entry: Column, position: Column) -> Column:
                path = self._child_path(parent["field_path"], entry["key"], position)
                return F.struct(path.alias("field_path"), entry["value"].alias("value"))

            empty_keys = F.array().cast("array<string>")
            array_entries = F.arrays_zip(empty_keys.alias("key"), items.alias("value"))
            return F.transform(
                F.coalesce(object_entries, array_entries, F.array()), build_child
            )

        def append_next_level(levels: Column, _: Column) -> Column:
            last_level = F.element_at(levels, -1)
            extended_levels = F.array_append(
                levels, F.flatten(F.transform(last_level, get_children))
            )
            return F.when(F.size(last_level) > 0, extended_levels).otherwise(levels)

        # The number of opening brackets in the JSON text is an upper bound on the nesting depth.
        steps = F.array_repeat(
            F.lit(0), F.regexp_count(F.to_json(node["value"]), F.lit(r"[\[{]"))
        )
        initial_levels = F.array(F.array(node)).cast(
            "array<array<struct<field_path:string,value:variant>>>"
        )
        return F.flatten(F.aggregate(steps, initial_levels, append_next_level))
