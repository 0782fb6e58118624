"""Document fingerprints as Merkle trees of paragraphs and sections, using only Spark expressions.

Each line is a paragraph. Sections use content-defined chunking: one ends at an empty line or at a
paragraph whose hash is below a threshold (one in eight on average). Because boundaries depend on
content rather than position, inserting a paragraph changes only its own section. Equal roots mean
equal texts. Otherwise, the comparison descends only into sections missing from the other tree to
find the edited paragraphs. Each paragraph also stores short hashes of its sentences, which locate
an edit within a long line.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermend.llm.arrays import let, runs, total
from ledgermend.llm.corpus import null_to_empty

# A paragraph ends its section if its hex digest sorts before this value.
_SECTION_BOUNDARY_THRESHOLD = "2"
# Split on exactly one space so that sentence weights sum to the paragraph's weight.
_SENTENCE_SPLIT_PATTERN = " (?<=[.!?] )"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the root hash as `fingerprint`, and the full `tree` for each row.

    Requires no shuffle. A null text is treated as empty, duplicate rows are each returned, and
    other columns are ignored.
    """
    trees = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text as a struct of `root`, `weight` and `sections`.

    Each section has a `hash`, a `number` and `paragraphs`. Each paragraph has a `hash`, a
    zero-based `number` within the text, `sentences` and a `weight` (its length in code points plus
    one for the separator). Hashes are SHA-256 over the level name and content. Each sentence has a
    `weight`, its `paragraph`, its `number` within that paragraph, and a 64-bit `hash` that does not
    contribute to the root.
    """

    def build_paragraph(line: Column, index: Column) -> Column:
        def build_sentence(sentence: Column, sentence_index: Column) -> Column:
            position = index.alias("paragraph"), sentence_index.alias("number")
            return struct(
                xxhash64(sentence).alias("hash"), _node_weight(sentence), *position
            )

        digest = _node_hash("paragraph", line).alias("hash")
        sentences = transform(
            split(line, _SENTENCE_SPLIT_PATTERN), build_sentence
        ).alias("sentences")
        return struct(digest, index.alias("number"), _node_weight(line), sentences)

    def is_section_end(paragraph: Column, next_paragraph: Column) -> Column:
        return (paragraph["weight"] == 1) | (
            paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD
        )

    def build_section(paragraphs: Column, index: Column) -> Column:
        digest = _node_hash("section", paragraphs["hash"]).alias("hash")
        return struct(digest, index.alias("number"), paragraphs.alias("paragraphs"))

    def build_root(sections: Column) -> Column:
        weight = total(flatten(sections["paragraphs"])["weight"]).alias("weight")
        root = _node_hash("document", sections["hash"]).alias("root")
        return struct(root, weight, sections.alias("sections"))

    leaves = transform(split(null_to_empty(text), "\n"), build_paragraph)
    return let(transform(runs(leaves, is_section_end), build_section), build_root)


def compare_trees(tree: Column, other: Column) -> Column:
    """Return a struct of `likeness` and the `sections`, `paragraphs` and `sentences` `other` lacks.

    `likeness` is a similarity from 0 to 1: the fraction of the two texts' combined weight that is
    in shared sentences. Duplicate nodes are matched one-to-one, earliest first. Moving a node does
    not count as an edit, so reordering sentences gives a `likeness` of 1 but a different root.
    """

    def compare(pair: Column) -> Column:
        left, right = pair[0], pair[1]

        def diff_paragraphs(sections: Column) -> Column:
            paragraphs = _symmetric_difference(_child_nodes(sections, "paragraphs"))
            return let(paragraphs, partial(diff_sentences, sections[0]))

        def diff_sentences(sections: Column, paragraphs: Column) -> Column:
            edited = let(
                _child_nodes(paragraphs, "sentences"),
                lambda sides: _multiset_difference(sides[0], sides[1]),
            )
            return let(edited, partial(build_result, sections, paragraphs[0]))

        def build_result(
            sections: Column, paragraphs: Column, sentences: Column
        ) -> Column:
            shared_weight = left["weight"] - total(sentences["weight"])
            positions = transform(
                sentences, lambda sentence: sentence.dropFields("hash", "weight")
            )
            return struct(
                (2 * shared_weight / (left["weight"] + right["weight"])).alias(
                    "likeness"
                ),
                sections["number"].alias("sections"),
                paragraphs["number"].alias("paragraphs"),
                positions.alias("sentences"),
            )

        empty_diff = array(array(), array()).cast("array<array<void>>")
        when_identical = when(left["root"] == right["root"], empty_diff)
        return let(
            when_identical.otherwise(_symmetric_difference(pair["sections"])),
            diff_paragraphs,
        )

    return let(array(tree, other), compare)


def _child_nodes(sides: Column, level: str) -> Column:
    return transform(sides, lambda nodes: flatten(nodes[level]))


def _symmetric_difference(sides: Column) -> Column:
    """Given a pair of node arrays, return the unmatched nodes of each side."""
    return let(
        sides,
        lambda pair: array(
            _multiset_difference(pair[0], pair[1]),
            _multiset_difference(pair[1], pair[0]),
        ),
    )


def _node_weight(text: Column) -> Column:
    return (length(text) + 1).alias("weight")


def _node_hash(level: str, content: Column) -> Column:
    return sha2(concat_ws(":", lit(level), content), 256)


def _multiset_difference(nodes: Column, others: Column) -> Column:
    """Return `nodes` minus `others`, matching one-to-one by hash and preserving order."""

    def sort_key(node: Column, position: Column) -> Column:
        return struct(node["hash"].alias("hash"), position.alias("place"))

    def unmatched_positions(hash_group: Column) -> Column:
        other_count = size(F.filter(hash_group["place"], lambda position: position < 0))
        return let(
            other_count,
            lambda n: F.filter(hash_group["place"], lambda _, k: k >= 2 * n),
        )

    other_keys = transform(others, lambda node: sort_key(node, lit(-1)))
    merged = sort_array(concat(other_keys, transform(nodes, sort_key)))
    hash_groups = runs(merged, lambda left, right: left["hash"] != right["hash"])
    positions = sort_array(flatten(transform(hash_groups, unmatched_positions)))
    remaining = transform(positions, lambda position: get(nodes, position))
    return when(arrays_overlap(nodes["hash"], others["hash"]), remaining).otherwise(
        nodes
    )
