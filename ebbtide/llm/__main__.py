"""Apply a text operator to a Parquet table and write the result to a new directory."""

import argparse

from pyspark.sql import SparkSession

from ebbtide.llm import (
    chat,
    compression,
    credentials,
    decontamination,
    fingerprints,
    jaccard,
    pages,
    quality,
    resampling,
    search,
    substrings,
    suffixes,
    tokenizer,
)

SINGLE_INPUT_TRANSFORMS = {
    "remove_repeated_passages": substrings.remove_repeated_passages,
    "remove_repeated_bytes": suffixes.remove_repeated_bytes,
    "similarity_classes": jaccard.similarity_classes,
    "fingerprint_texts": fingerprints.fingerprint_texts,
    "redact_secrets": lambda docs: credentials.redact_secrets(
        credentials.find_secrets(docs)
    ),
    "extract_main_text": pages.extract_main_text,
    "format_turns": chat.format_turns,
    "encode_texts": lambda docs: tokenizer.encode_texts(
        docs, tokenizer.load_vocabulary()
    ),
    "decode_tokens": lambda docs: tokenizer.decode_tokens(
        docs, tokenizer.load_vocabulary()
    ),
}
TWO_INPUT_TRANSFORMS = {
    "classify_quality": quality.classify_quality,
    "drop_contaminated": decontamination.drop_contaminated,
    "cut_benchmark_spans": decontamination.cut_benchmark_spans,
    "draw_documents": resampling.draw_documents,
    "top_matches": search.top_matches,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ebbtide.llm", description=__doc__)
    parser.add_argument(
        "operator",
        choices=[*SINGLE_INPUT_TRANSFORMS, *TWO_INPUT_TRANSFORMS, "compress_vectors"],
    )
    parser.add_argument("table")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--against",
        help="the table of trusted doc_ids, benchmark items, targets or candidates",
    )
    args = parser.parse_args(argv)
    if bool(args.against) != (args.operator in TWO_INPUT_TRANSFORMS):
        parser.error(
            f"--against goes with {', '.join(TWO_INPUT_TRANSFORMS)}, and only with those"
        )

    spark = (
        SparkSession.builder.appName(f"ebbtide {args.operator}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    input_dfs = [
        spark.read.parquet(path) for path in (args.table, args.against) if path
    ]
    if args.operator == "compress_vectors":
        compression.compress_vectors(*input_dfs, args.output_dir)
    else:
        (SINGLE_INPUT_TRANSFORMS | TWO_INPUT_TRANSFORMS)[args.operator](
            *input_dfs
        ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
