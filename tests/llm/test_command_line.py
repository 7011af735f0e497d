from crmweave.llm.__main__ import main
from tests.support.tables import read_table, sample_folder


def test_job_writes_output_table(spark, tmp_path):
    main(
        [
            "chat_examples",
            "--data",
            str(sample_folder("sf0.001")),
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    n_replies = sum(
        turn["role"] == "assistant"
        for turn in read_table(sample_folder("sf0.001"), "conversations")
    )
    assert (
        sum(example["trainable"] for example in read_table(tmp_path, "chat_examples"))
        == n_replies
    )
