"""Tunable parameters of the recommender, frozen so one object serves a run."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RecommendConfig:
    # Result size and ordering.
    k: int = 150
    # Score at or above which a usage row counts as qualified.
    qualify_threshold: float = 70.0
    # Distinct-group counts at which the rating steps up: 1 + bounds reached.
    rating_bounds: tuple[int, ...] = (2, 3, 5, 7)
    # Segment selection: ids sorting below this text are processed.
    segment_cutoff: str = "2000"
    # Grade text -> grade label; any other grade gets the fallback label.
    grade_labels: tuple[tuple[str, int], ...] = (("1", 1), ("2", 2))
    fallback_label: int = 3
    # Factor model.
    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.01
    seed: int = 42
    # Fewest blocks of users and of items in the fit: set it to about the cluster's cores.
    als_blocks: int = 10
    # Pair generation: items per block when a segment's item set is tiled
    # so that no task ever holds more than a block x block tile of pairs.
    pair_block_rows: int = 256
    # Cells, of the 128 in each segment, that an approximate recommendation looks into;
    # many, as a list of k takes a large share of the items that one grade label may see.
    probed_cells: int = 80
    # Published files: at least this many per segment, and about this many rows per file.
    min_files_per_segment: int = 1
    rows_per_file: int = 1_000_000
    # Segments written and recorded together; a stopped run repeats at most this many.
    segments_per_write: int = 4

    def label_map(self) -> dict[str, int]:
        return dict(self.grade_labels)


DEFAULT = RecommendConfig()
