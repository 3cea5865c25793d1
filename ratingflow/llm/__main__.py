"""Run one corpus query over a data folder and write its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from ratingflow.llm import queries
from ratingflow.session import build_session

QUERIES = [
    queries.document_shards,
    queries.document_languages,
    queries.repeated_passages,
    queries.token_round_trip,
    queries.nearest_embeddings,
    queries.packed_documents,
    queries.documents_without_boilerplate,
    queries.near_duplicate_components,
    queries.quality_verdicts,
    queries.archived_pages,
    queries.tokenizer_alignment,
    queries.phrase_collocations,
    queries.page_texts,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="ratingflow.llm",
        description=__doc__,
        epilog="queries:\n"
        + "\n".join(
            f"  {name:30} {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
