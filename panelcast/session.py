"""Spark session settings and the shared folder that jobs write into.

Jobs write their outputs (clean tables, fitted state, run results,
submissions) under a *workspace*: the folder named by the session setting
``panelcast.workspace``, else a ``panelcast`` folder inside the cluster's
``spark.checkpoint.dir``.  Every run writes into a fresh sub-folder, so a job
never overwrites or deletes what an earlier run left behind.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

WORKSPACE_CONF = "panelcast.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a panel job relies on.  ``requireAllClusterKeysForCoPartition``
# off lets one hash partitioning on (Store, Dept) serve every later
# aggregate and join on (Store, Dept, ...), so the big table shuffles once.
PANEL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "panelcast",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the panel settings; the web UI stays off."""
    b = (SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if master:
        b = b.master(master)
    for k, v in PANEL_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Grouped-map and batch-map functions are pickled by reference; workers that
    were not started with the package on their path receive it as a zip
    through ``addPyFile``, Spark's standard way to distribute Python code.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    out = Path(tempfile.mkdtemp(prefix="panelcast-code-")) / "panelcast.zip"
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for f in pkg.rglob("*"):
            if f.is_file() and "__pycache__" not in f.parts:
                z.write(f, Path("panelcast") / f.relative_to(pkg))
    sc.addPyFile(str(out))
    _SHIPPED.add(app)


def apply_panel_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings of ``PANEL_CONF`` on an existing session."""
    for k, v in PANEL_CONF.items():
        if k == "spark.sql.session.timeZone":
            continue
        try:
            spark.conf.set(k, v)
        except Exception:
            pass


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; only a local session without one gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get(CHECKPOINT_CONF, None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running panel jobs")
        current = tempfile.mkdtemp(prefix="panelcast-ckpt-")
        sc.setCheckpointDir(current)
    return current


def workspace(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    ws = spark.conf.get(WORKSPACE_CONF, None)
    if ws:
        return ws.rstrip("/")
    base = checkpoint_dir(spark)
    ws = base.rstrip("/") + "/panelcast"
    spark.conf.set(WORKSPACE_CONF, ws)
    return ws


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: nothing in it exists yet."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
