"""kestrel: a Spark-native catalog of versioned software components.

The library turns listings of checked-out source trees, component manifests,
repository tags, documentation pages and spell-check reports into typed
DataFrames, and builds everything downstream of them as composable
DataFrame-to-DataFrame operators: the component inventory per tree and version,
version resolution, the merged catalog of the two trees, release changelogs,
stability tables and marker-based page updates.
"""

from kestrel.config import CatalogConfig, DEFAULT_CONFIG

__all__ = ["CatalogConfig", "DEFAULT_CONFIG"]
