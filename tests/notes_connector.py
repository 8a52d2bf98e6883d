"""A fake connector that reads records from a JSON file."""

from __future__ import annotations

import json
from pathlib import Path

from ingestlib import Connector


class NotesConnector(Connector):
    """Test connector that uses record positions in the file as offsets."""

    name = "notes"

    def tables(self):
        return ["notes", "pinned"]

    def schema(self, table):
        return "id bigint, at bigint, text string"

    def metadata(self, table):
        mode = "cdc_with_deletes" if table == "notes" else "snapshot"
        return {
            "primary_keys": [self.options.get("key", "id")],
            "cursor_field": "at",
            "ingestion_type": mode,
        }

    def end_offset(self, table):
        return {"position": len(self._log())}

    def pieces(self, table, start, end):
        return [(start.get("position", 0), end["position"])]

    def records(self, table, partition, deletes):
        yield [
            record
            for record in self._log()[slice(*partition)]
            if record.get("deleted", False) == deletes
        ]

    def _log(self):
        return json.loads(Path(self.options["log"]).read_text())
