"""Document fingerprints as invertible Bloom lookup tables (IBLTs; Eppstein, Goodrich, Uyeda and Varghese, 2011).

Every distinct paragraph is hashed to a digest, which is inserted into one cell of each of three
sub-tables. A cell holds a count, the XOR of its digests and the XOR of their checksums. Subtracting
the tables of two versions cancels all shared paragraphs, regardless of their number. The difference is
decoded by peeling: a pure cell holds a single digest that can be read directly, and removing that digest
from its other cells exposes more pure cells.

All operations are per-row column expressions, so there is no shuffle. A table stores only its non-empty
cells and is built by sorting, which takes O(n log n) for n paragraphs.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.llm.corpus import null_to_empty

NUM_SUBTABLES = 3
# Cells per sub-table in a fingerprint. About 1.5 times as many differing paragraphs can be recovered.
DEFAULT_WIDTH = 8
GROWTH_FACTOR = 4
# By the last attempt, the cell count exceeds the maximum possible number of paragraphs in a text.
_MAX_ATTEMPTS = 20

_CELLS_TYPE = (
    "array<struct<place: bigint, count: int, digests: bigint, checks: bigint>>"
)
_DIFFERENCE_TYPE = "struct<recovered: boolean, width: bigint, removed: array<bigint>, added: array<bigint>, likeness: double>"


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct ``xxhash64`` digests of a text's trimmed, non-blank lines, or an empty array for null."""
    lines = F.transform(
        F.split(null_to_empty(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def fingerprint(digests: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize the IBLT of :func:`paragraph_digests` as a string of at most ``3 * width`` cells, for any input size.

    Texts with the same set of paragraphs have the same fingerprint, including null and empty texts.
    """

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":",
            *[F.hex(cell[field]) for field in ("place", "count", "digests", "checks")],
        )

    table = _table(digests, F.lit(width).cast("bigint"))
    return F.concat(
        F.lit(f"{width}|"), F.array_join(F.transform(table, serialize_cell), ",")
    )


def diff_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints into a :func:`reconcile_digests` result, or null if their widths differ.

    If too many paragraphs differ for that width, ``recovered`` is false, the lists are partial and
    ``likeness`` is null.
    """

    def diff_parsed(parsed: Column) -> Column:
        width = parsed["old"]["width"]
        return F.when(
            width == parsed["new"]["width"],
            _diff_at_width(parsed["old"]["cells"], parsed["new"]["cells"], width),
        )

    return _let(
        F.struct(
            _parse_fingerprint(old).alias("old"), _parse_fingerprint(new).alias("new")
        ),
        diff_parsed,
    )


def reconcile_digests(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Reconcile two versions of a document from their :func:`paragraph_digests`.

    The first attempt subtracts the tables of their fingerprints. Whenever peeling fails, both tables are
    rebuilt four times as wide, with new hash seeds. The result is a struct of ``recovered``, the ``width``
    that succeeded, the sorted ``removed`` and ``added`` digests, and ``likeness``: the Jaccard similarity
    of the paragraph sets, which is 1 for two empty texts.
    """
    widths = F.lit(
        [width * GROWTH_FACTOR**attempt for attempt in range(_MAX_ATTEMPTS)]
    ).cast("array<bigint>")

    def reconcile(versions: Column) -> Column:
        def try_decode(previous_result: Column, next_width: Column) -> Column:
            return F.when(previous_result["recovered"], previous_result).otherwise(
                _diff_at_width(
                    _table(versions[0], next_width),
                    _table(versions[1], next_width),
                    next_width,
                )
            )

        return F.aggregate(widths, F.lit(None).cast(_DIFFERENCE_TYPE), try_decode)

    return _let(F.array(old, new), reconcile)


def _diff_at_width(old: Column, new: Column, width: Column) -> Column:
    def build_result(tables: Column, peeled: Column) -> Column:
        recovered = F.size(peeled["cells"]) == 0
        n_paragraphs = (
            F.aggregate(F.flatten(tables)["count"], F.lit(0.0), lambda acc, x: acc + x)
            / NUM_SUBTABLES
        )
        n_differing = F.size(peeled["removed"]) + F.size(peeled["added"])
        similarity = F.coalesce(
            F.try_divide(n_paragraphs - n_differing, n_paragraphs + n_differing),
            F.lit(1.0),
        )
        return F.struct(
            recovered.alias("recovered"),
            width.alias("width"),
            F.sort_array(peeled["removed"]).alias("removed"),
            F.sort_array(peeled["added"]).alias("added"),
            F.when(recovered, similarity).alias("likeness"),
        )

    def subtract_and_peel(tables: Column) -> Column:
        negated = F.transform(
            tables[1], lambda cell: cell.withField("count", -cell["count"])
        )
        return _let(
            _peel(_merge_cells(F.concat(tables[0], negated)), width),
            lambda peeled: build_result(tables, peeled),
        )

    return _let(F.array(old, new), subtract_and_peel)


def _peel(cells: Column, width: Column) -> Column:
    """Decode an IBLT by repeatedly removing the digests of pure cells until no pure cell remains."""

    def build_state(cells: Column, removed: Column, added: Column) -> Column:
        done = F.lit(False).alias("done")
        return F.struct(
            cells.alias("cells"), removed.alias("removed"), added.alias("added"), done
        )

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == F.xxhash64(cell["digests"])),
        )
        return F.array_distinct(pure_cells["digests"])

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            remaining_cells = _merge_cells(
                F.concat(
                    state["cells"],
                    _digests_to_cells(pure_digests[0], -1, width),
                    _digests_to_cells(pure_digests[1], 1, width),
                )
            )
            next_state = build_state(
                remaining_cells,
                F.concat(state["removed"], pure_digests[0]),
                F.concat(state["added"], pure_digests[1]),
            )
            return F.when(F.size(F.flatten(pure_digests)) > 0, next_state).otherwise(
                state.withField("done", F.lit(True))
            )

        pure_digests = F.array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return F.when(state["done"], state).otherwise(
            _let(pure_digests, remove_digests)
        )

    empty_array = F.array().cast("array<bigint>")
    # Each iteration permanently empties a cell, so the cell count bounds the number of iterations.
    return _let(
        cells,
        lambda initial_cells: F.aggregate(
            initial_cells,
            build_state(initial_cells, empty_array, empty_array),
            peel_once,
        ),
    )


def _table(digests: Column | str, width: Column) -> Column:
    return _merge_cells(_digests_to_cells(digests, 1, width))


def _digests_to_cells(digests: Column | str, count: int, width: Column) -> Column:
    """Build one single-digest cell per digest and sub-table. The width is part of the hash seed."""

    def build_cells(digest: Column) -> Column:
        cell_indices = [
            F.pmod(F.xxhash64(digest, width + subtable), width) + width * subtable
            for subtable in range(NUM_SUBTABLES)
        ]
        return F.array(
            *[
                _cell(cell_index, F.lit(count), digest, F.xxhash64(digest))
                for cell_index in cell_indices
            ]
        )

    return F.flatten(F.transform(digests, build_cells))


def _merge_cells(cells: Column) -> Column:
    """Merge cells that share an index (``place``) and drop those that cancel out."""

    def add_cells(a: Column, b: Column) -> Column:
        digest_xor, checksum_xor = (
            a[field].bitwiseXOR(b[field]) for field in ("digests", "checks")
        )
        return _cell(a["place"], a["count"] + b["count"], digest_xor, checksum_xor)

    def merge_runs(sorted_cells: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(sorted_cells, index - 1)["place"].eqNullSafe(
                F.get(sorted_cells, index)["place"]
            )

        def sum_run(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(sorted_cells, start + 2, end - start - 1),
                F.get(sorted_cells, start),
                add_cells,
            )

        boundaries = F.filter(F.sequence(F.lit(0), F.size(sorted_cells)), is_boundary)
        return _let(
            boundaries,
            lambda offsets: F.transform(
                offsets,
                lambda start, run_idx: sum_run(start, F.get(offsets, run_idx + 1)),
            ),
        )

    return F.filter(
        _let(F.sort_array(cells), merge_runs),
        lambda cell: (cell["count"] != 0) | (cell["checks"] != 0),
    )


def _cell(
    cell_index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    return F.struct(
        cell_index.alias("place"),
        count.alias("count"),
        digest_xor.alias("digests"),
        checksum_xor.alias("checks"),
    )


def _parse_fingerprint(text: Column | str) -> Column:
    def parse_cell(serialized: Column) -> Column:
        return _cell(
            *[
                F.conv(F.split_part(serialized, F.lit(":"), F.lit(field)), 16, -10)
                for field in (1, 2, 3, 4)
            ]
        )

    cells = F.transform(
        F.array_remove(F.split(F.substring_index(text, "|", -1), ","), ""), parse_cell
    )
    return F.struct(
        F.substring_index(text, "|", 1).cast("bigint").alias("width"),
        cells.cast(_CELLS_TYPE).alias("cells"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; inside a lambda, Spark would recompute it at every reference."""
    return F.transform(F.array(value), body)[0]
