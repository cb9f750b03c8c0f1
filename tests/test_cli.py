"""Tests for the command-line interface."""

from scoreatlas.cli import main
from tests.support.builders import (
    make_zip,
    box,
    make_candidate,
    make_csv,
    make_shapefile,
    write_files,
    write_tables,
)


def read_cli_output_table(spark, capsys):
    return spark.read.parquet(capsys.readouterr().out.splitlines()[-1])


def test_archives_are_extracted_and_ingested(spark, tmp_path, capsys):
    content = make_csv([make_candidate(1, "001", "AA", 512.5)])
    input_dir = write_files(
        tmp_path / "inbox", {"a.zip": make_zip(("data/a.csv", content))}
    )
    main(["extract", input_dir, str(tmp_path / "raw")])
    main(["ingest", capsys.readouterr().out.splitlines()[-1], str(tmp_path / "tables")])
    assert read_cli_output_table(spark, capsys).select(
        "file_path", "nu_nota_mt"
    ).collect() == [("data/a.csv", 512.5)]


def test_shapefiles_are_loaded(spark, tmp_path, capsys):
    shapefile_dir = write_files(
        tmp_path / "shapes",
        make_shapefile("lakes", [[box(0, 0, 1, 1)]], {"DEPTH": ["12"]}),
    )
    main(["boundaries", shapefile_dir, str(tmp_path / "tables")])
    features_df = spark.read.parquet(
        capsys.readouterr().out.splitlines()[-1] + "/features"
    )
    assert features_df.select("attributes", "status").collect() == [
        ([("DEPTH", "C", "12")], "no_crs")
    ]


def test_query_output_is_readable_after_scratch_data_cleanup(spark, tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path,
        microdata=[make_candidate(1, "001", "AA"), make_candidate(2, "002", "AA", 600)],
    )
    main(["query", "rankings.candidate_ranks", tables_dir, str(tmp_path / "ranks")])
    assert dict(
        read_cli_output_table(spark, capsys)
        .select("nu_inscricao", "country_rank")
        .collect()
    ) == {2: 1, 1: 2}
