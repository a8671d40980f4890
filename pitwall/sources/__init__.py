"""Entity specifications and the two landing stores (files and landed-line tables)."""

from pitwall.sources.entities import ENTITIES, Entity, bronze_schema

__all__ = ["ENTITIES", "Entity", "bronze_schema"]
