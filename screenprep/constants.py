"""Fixed names and values shared by the jobs."""

# The nine dose-response metrics of the response table, in column order.
METRICS = (
    "fit_auc",
    "fit_ic50",
    "fit_r2",
    "fit_ec50se",
    "fit_einf",
    "fit_hs",
    "aac",
    "auc",
    "dss",
)

# Copy-number class edges and labels: a value v gets label i when
# edges[i] < v <= edges[i + 1]; the lowest edge itself belongs to the first
# class and values outside [0, 2] have no class.
COPY_NUMBER_EDGES = (0.0, 0.5210507, 0.7311832, 1.214125, 1.422233, 2.0)
COPY_NUMBER_LABELS = (-2, -1, 0, 1, 2)

# Fill values of the dense matrices.
EXPRESSION_FILL = 0.0
COPY_NUMBER_FILL = 1.0
MUTATION_FILL = 0

# Train, test and validation shares of every split.
SPLIT_RATIO = (8, 1, 1)
SPLIT_PARTS = ("train", "test", "val")
SPLIT_TYPES = ("mixed_set", "drug_blind", "cancer_blind")

# Prefix of sample labels in every output.
SAMPLE_PREFIX = "SAMPLE_ID_"

# Gene id source kept for the gene reference.
ENSEMBL_SOURCE = "ensembl_gene"

# Columns of one experiment: a screening result is identified by these.
EXPERIMENT_KEY = ("improve_sample_id", "improve_drug_id", "time", "study")

# A measurement is late when it arrives more than this long after the assay.
LATE_AFTER_MICROS = 30 * 24 * 3600 * 1_000_000
MICROS_PER_DAY = 24 * 3600 * 1_000_000
