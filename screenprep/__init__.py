"""screenprep: Spark jobs that turn drug-screening datasets into model inputs.

The package reads several cancer drug-response screening datasets (dose-response
fits, drug structures, expression, copy number and mutation calls), combines
them into one numbered response table, draws repeated train/test/validation
splits and builds the feature tables used to train response models.  Every
step is a DataFrame transformation, so the work is planned by Catalyst and
runs distributed on the cluster.
"""

from screenprep.constants import METRICS

__all__ = ["METRICS"]
__version__ = "0.1.0"
