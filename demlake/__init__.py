"""demlake: gridded Earth-observation analytics on Spark DataFrames.

Rasters, satellite scenes and per-pixel feature tables are plain DataFrames keyed by
global grid cells. The package covers the whole terrain workload: catalog scans,
raster block ingest, regional mosaics, resampling onto a common fine grid, elevation
masks and vertical-datum shifts, scene filtering, cloud masks and composites, patch
keys and blocks, profiling, sampling and splits, scaling, and MLlib workflows that
learn the gap between a radar surface model and the bare ground.
"""

from demlake.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
