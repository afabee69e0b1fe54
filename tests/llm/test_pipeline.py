import corpus_pipeline
from boxmart.sources.scratch import materialise
from tests.llm.texts import replace_words, frame, prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose(9, 30)


def write_docs(spark, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    frame(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic.
    texts = {
        1: prose(1, 200),
        2: replace_words(prose(1, 200), 100),
        3: f"{prose(3)} {QUESTION}",
        4: f"Home | News | Sport\n{prose(4)} Write to ann@mail.example soon.",
        5: "Too short.",
        6: None,
        7: "",
        8: prose(8, 50_000),
        None: prose(10),
    }
    rows = [(doc_id, text, None, "src0", None) for doc_id, text in texts.items()]
    docs = with_conflicting_columns(frame(spark, [*rows, rows[0]], SCHEMA))
    data_dir = write_docs(spark, tmp_path, docs)
    columns = docs.columns
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, data_dir), name)
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.select("doc_id").orderBy("doc_id").collect()]
        )

    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 8],
        [None, 1, 3, 4, 8],
        *[[None, 1, 4, 8]] * 3,
    ]
    cleaned = f"{prose(4)} Write to [EMAIL] soon."
    assert tuple(
        docs.filter("doc_id = 4").select("text", "n_chars", "kept").first()
    ) == (cleaned, len(cleaned), "mine")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_docs(spark, tmp_path, frame(spark, [], SCHEMA))
        ).collect()
        == []
    )
