"""Relational building blocks of the mart: keys, versions, SCD replay, DML, checks, routing."""
