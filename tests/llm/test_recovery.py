"""Tests that results are unchanged when shuffle output is lost mid-job."""

from gatebook.llm.packing import pack_documents
from gatebook.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.texts import documents, generate_text
from tests.test_recovery import losing_shuffle_output


def test_salted_dedup_and_packing_are_deterministic_under_recomputation(
    spark, as_at_scale
):
    rows = [
        (n, f"{generate_text(n % 9, n)} {generate_text(60, -1 - n % 7)}")
        for n in range(200)
    ]

    def dedup_and_pack() -> list[tuple]:
        return collect_rows(
            pack_documents(remove_repeated_passages(documents(spark, rows)), 64)
        )

    with losing_shuffle_output(spark, every_seconds=0.5):
        recovered_rows = dedup_and_pack()
    assert_same_rows(recovered_rows, dedup_and_pack())
