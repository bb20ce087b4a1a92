"""Run pipeline stages in order with checkpointing, so an interrupted run resumes after its last completed stage."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from featureworks.sources.tables import create_local_dataframe
from featureworks.sources.warehouse import Warehouse


class Stage(NamedTuple):
    """A pipeline step that persists its outputs. ``setting`` is the configuration those outputs depend on."""

    name: str
    setting: object
    run: Callable[[], object]


def run_stages(
    warehouse: Warehouse,
    checkpoint_table: str,
    stages: Sequence[Stage],
    stop_after: str,
) -> list[str]:
    """Run the pending stages up to and including ``stop_after``, and return their names.

    A stage and its setting are recorded in ``checkpoint_table`` only after all of its outputs are written. If the
    setting has since changed, that stage and all downstream stages are rerun.
    """

    def save_checkpoint(completed: dict[str, str]) -> None:
        warehouse.replace(
            checkpoint_table,
            create_local_dataframe(
                warehouse.spark, completed.items(), "stage string, setting string"
            ),
        )

    checkpoint = (
        dict(warehouse.read(checkpoint_table).collect())
        if warehouse.exists(checkpoint_table)
        else {}
    )
    completed, executed = {}, []
    for stage in stages[: [stage.name for stage in stages].index(stop_after) + 1]:
        if checkpoint.get(stage.name) != str(stage.setting):
            if checkpoint != completed:
                save_checkpoint(completed)
            stage.run()
            executed.append(stage.name)
            checkpoint = completed | {stage.name: str(stage.setting)}
            save_checkpoint(checkpoint)
        completed[stage.name] = str(stage.setting)
    return executed
