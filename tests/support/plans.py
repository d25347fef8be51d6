"""Helpers for inspecting Spark's executed query plans and stage metrics."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import takewhile


def get_executed_plan(df):
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def finished_stages(spark):
    """Yield a list that is filled on exit with the metrics of every stage that ran during the block, in any thread."""

    def iter_stages():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    stage_metrics = []
    yield stage_metrics
    new_stages = takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages())
    stage_metrics += (stage for stage in new_stages if stage.numCompleteTasks())
