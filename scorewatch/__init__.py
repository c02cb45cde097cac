"""scorewatch: train, score and evaluate binary classifiers and k-means models on Spark.

The package works on labelled numeric observations (an id, a 0/1 target and five
continuous features), on CSV files that arrive in a watched folder, and on logs of
model scores. Everything runs as Spark DataFrame, ML and Structured Streaming jobs:

* ``sources``   -- tables, CSV import/export, the watched-folder file listing
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- splits, feature checks, exact threshold metrics, silhouette,
                   score-log maintenance, parsing of dropped files
* ``models``    -- model catalogue, frozen-model export/load, training
* ``plans``     -- table-level jobs that combine the operators into reports
* ``streaming`` -- folder streams, streaming scoring and per-file monitors
"""

FEATURES = ("feature1", "feature2", "feature3", "feature4", "feature5")
OBSERVATION_COLUMNS = ("id", "target") + FEATURES
