"""Resumable nightly refresh from an ERP export to published KPIs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.plans.outcome import Publication, publish_checked
from tallyhouse.plans.raw_layer import load_raw_layer, raw_dataset
from tallyhouse.plans.warehouse_build import publish_with_facts, write_dimensions
from tallyhouse.quality.report import CheckReport
from tallyhouse.quality.views import reconcile_semantic_layer
from tallyhouse.semantic.inventory_views import inventory_position
from tallyhouse.semantic.kpis import kpi_reference
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.sources import files
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import StoreVersion, TableStore

STAGES = ("raw", "dimensions", "warehouse", "kpis")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """A refresh run, identified by ``run_id``, over the ``raw``, ``warehouse`` and ``kpis`` stores in ``folder``.

    A stage is complete once its report exists in ``runs/<run_id>``. Rerunning with the same ID skips
    completed stages; a new batch needs a new ID. A stage interrupted between publishing and writing
    its report republishes the same rows.

    Each report records the store version its stage published, and the next stage reads that version. A
    resumed run therefore continues with its own batch, even if other versions were published in between.
    """

    source: ErpDataset
    folder: str
    run_id: str

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def store(self, layer: str) -> TableStore:
        """Return the table store for ``layer``."""
        return TableStore(self.spark, f"{self.folder}/{layer}")

    def finished_stages(self) -> list[str]:
        """Return the stages this run has already completed."""
        return [
            stage
            for stage in STAGES
            if files.exists(self.spark, self._report_path(stage))
        ]

    def run(self, stop_after: str = STAGES[-1]) -> CheckReport:
        """Run pending stages through ``stop_after`` and return the check results of all stages up to that point."""
        stage_handlers = {
            "raw": self._load_raw,
            "dimensions": self._write_dimensions,
            "warehouse": self._publish_warehouse,
            "kpis": self._publish_kpis,
        }
        finished = self.finished_stages()
        checks = CheckReport()
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            _log.info(
                "Run %s: %s stage %s",
                self.run_id,
                "keeping" if stage in finished else "starting",
                stage,
            )
            if stage not in finished:
                publication = stage_handlers[stage]()
                stage_report = {
                    "edition": publication.tables.number,
                    **publication.report.as_json(),
                }
                files.create_json(self.spark, self._report_path(stage), stage_report)
            checks += CheckReport.read(self.spark, self._report_path(stage))
        return checks

    def _load_raw(self) -> Publication:
        publication, _ = load_raw_layer(self.source, self.store("raw"))
        return publication

    def _write_dimensions(self) -> Publication:
        """Write the dimensions to an unpublished draft, to be validated together with the facts."""
        draft = self.store("warehouse").draft(self.run_id)
        write_dimensions(raw_dataset(self._published("raw")), draft)
        draft.save()
        return Publication(draft, CheckReport())

    def _publish_warehouse(self) -> Publication:
        return publish_with_facts(
            raw_dataset(self._published("raw")),
            self.store("warehouse").draft(self.run_id),
        )

    def _publish_kpis(self) -> Publication:
        model = SemanticModel.stored(self._published("warehouse"))
        model.pin_positions()
        draft = self.store("kpis").draft()
        draft.replace("kpi_reference", kpi_reference(model))
        checks = reconcile_semantic_layer(
            model.star, draft["kpi_reference"], inventory_position(model)
        )
        return publish_checked(draft, checks)

    def _published(self, layer: str) -> StoreVersion:
        return self.store(layer).edition(
            files.read_json(self.spark, self._report_path(layer))["edition"]
        )

    def _report_path(self, stage: str) -> str:
        return f"{self.folder}/runs/{self.run_id}/{stage}.json"
