"""Domain constants of the catalog, kept in one place.

Every operator that needs one of these takes a ``CatalogConfig`` (defaulting to
``DEFAULT_CONFIG``), so a deployment can point links, repository names, marker
prefixes and footnotes at its own project without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


# The five component kinds, in the order inventories are exported.
COMPONENT_TYPES = ("connector", "exporter", "extension", "processor", "receiver")

# Directories that add one nesting level below a component type.
SUBTYPES = ("encoding", "observer", "storage")

# Names that are never components, at either depth: exact names ...
EXCLUDED_NAMES = ("internal", "testdata")
# ... and name prefixes and suffixes.
EXCLUDED_PREFIXES = (".", "_")
EXCLUDED_SUFFIXES = ("test", "helper")

# Helper packages that sit beside top-level components but are not components.
EXCLUDED_TOP_LEVEL = (
    "extensionauth",
    "extensioncapabilities",
    "extensionmiddleware",
    "opampcustommessages",
)

# The two source trees a catalog is built from.
DISTRIBUTIONS = ("core", "contrib")

# Signals shown as table columns for receivers, processors and exporters.
TABLE_SIGNALS = ("traces", "metrics", "logs")

# Top-level manifest keys the catalog keeps.
KEPT_MANIFEST_KEYS = (
    "type",
    "display_name",
    "status",
    "attributes",
    "metrics",
    "resource_attributes",
)


@dataclass(frozen=True)
class CatalogConfig:
    """Deployment settings of the catalog.

    ``repository_base`` names the core tree's repository; other trees are
    ``{repository_base}-{distribution}``. Links in rendered tables point at
    ``core_repo_url`` for components that come from core and at
    ``contrib_repo_url`` otherwise.
    """

    repository_base: str = "components"
    core_repo_url: str = "https://example.org/components"
    contrib_repo_url: str = "https://example.org/components-contrib"
    marker_prefix: str = "GENERATED"
    marker_source: str = "kestrel"
    distributions_footnote: str = (
        "[^1]:\n"
        "    Distributions that ship this component (core, contrib,\n"
        "    K8s and others).\n"
    )
    stability_footnote: str = (
        "[^2]:\n"
        "    Stability levels follow the component stability\n"
        "    definitions of the project.\n"
    )
    component_types: tuple[str, ...] = field(default=COMPONENT_TYPES)
    subtypes: tuple[str, ...] = field(default=SUBTYPES)

    def with_markers(self, prefix: str | None = None, source: str | None = None) -> "CatalogConfig":
        """A copy with another marker prefix and/or source; ``None`` keeps the current one."""
        return replace(self, marker_prefix=prefix or self.marker_prefix,
                       marker_source=source or self.marker_source)

    def repository_name(self, distribution: str) -> str:
        if distribution == "core":
            return self.repository_base
        return f"{self.repository_base}-{distribution}"


DEFAULT_CONFIG = CatalogConfig()
