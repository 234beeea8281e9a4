"""Results do not depend on how the inputs are partitioned."""

from conftest import export_files
from termlens.plans import runs
from termlens.plans.model import ActivityModel
from termlens.sources.tables import Inputs


class _Repartitioned(Inputs):
    def __getitem__(self, name):
        return super().__getitem__(name).repartition(7)


def test_small_exports_use_every_core(spark):
    """Parsing takes long for its bytes, so adaptive execution mustn't merge the exports into one task."""
    files = export_files(spark, [(k, k, "calendar", "") for k in range(40)])
    model = ActivityModel(spark, "", inputs=Inputs(spark, "").replacing(export_files=files))
    assert model.files.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_results_independent_of_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plain = ActivityModel(spark, root)
    shuffled = ActivityModel(spark, root, inputs=_Repartitioned(spark, root))
    for attr in ("schedule", "email", "finances", "location", "event_attendance", "media",
                 "ledger_lines", "watch_history"):
        a = sorted(getattr(plain, attr).collect(), key=str)
        b = sorted(getattr(shuffled, attr).collect(), key=str)
        assert a == b, attr
    assert runs.term_gpa(spark, root).count() > 0
