import pytest

from ebbtide.llm.__main__ import main


def test_operator_reads_input_tables_and_writes_output(spark, sample_dir, output_dir):
    command = ["drop_contaminated", f"{sample_dir}/documents.parquet", output_dir]
    with pytest.raises(SystemExit):
        main(command)

    main([*command, "--against", f"{sample_dir}/benchmark.parquet"])

    docs = spark.read.parquet(command[1])
    decontaminated_docs = spark.read.parquet(output_dir)
    assert (
        decontaminated_docs.columns == docs.columns
        and 0 < decontaminated_docs.count() < docs.count()
    )
