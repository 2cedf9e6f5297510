"""Expression without the datasets' own level and spread."""

import pytest

from screenprep import jobs
from tests import tables as tb


def test_adjusted_values_by_hand(spark, scratch):
    values = {("a", 1): 1.0, ("a", 2): 3.0, ("b", 3): 10.0, ("b", 4): 16.0, ("c", 5): 7.0, ("c", 6): float("inf")}
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a", "b", "c"))
    tb.write_table(spark, root, "experiments", [tb.experiment(d, s, "D") for d, s in values])
    tb.write_table(spark, root, "genes", [tb.gene(10, "G", "ENSG10", 0)])
    tb.write_table(spark, root, "transcriptomics", [tb.omics("transcriptomics", d, s, 10, v) for (d, s), v in values.items()])
    out = f"{scratch}/adjusted"
    found = {r.improve_sample_id: r.adjusted for r in jobs.batch_adjusted_expression(spark, root, out).collect()}
    grand = (1 + 3 + 10 + 16 + 7) / 5
    pooled = ((1 + 1 + 9 + 9 + 0) / 5) ** 0.5
    wanted = {1: grand - pooled, 2: grand + pooled, 3: grand - pooled, 4: grand + pooled, 5: grand}
    assert found == pytest.approx(wanted)

    lines = [r.value.split("\t") for r in spark.read.text(out).collect()]
    assert [x[0] for x in lines] == ["ensembl_gene_id", "entrez_id", "gene_symbol", *(f"SAMPLE_ID_{s}" for s in range(1, 7))]
    assert [float(x[1]) for x in lines[3:]] == pytest.approx([wanted[s] for s in range(1, 6)] + [0.0])
