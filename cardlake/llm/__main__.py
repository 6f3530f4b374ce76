"""Apply one text operator to a directory of Parquet tables and write the result as Parquet."""

from argparse import ArgumentParser

from cardlake.llm import queries
from cardlake.session import build_session
from cardlake.storage.scratch import ScratchScope

QUERIES = {
    query.__name__: query
    for query in (
        queries.packed_pieces,
        queries.word_piece_counts,
        queries.deduplicated_lines,
        queries.near_duplicate_classes,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.nearest_embeddings,
        queries.formatted_conversations,
        queries.repeated_passages,
        queries.quality_grades,
    )
}


def main() -> None:
    parser = ArgumentParser("python -m cardlake.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args()
    with build_session(f"cardlake {args.query}") as spark, ScratchScope():
        QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
