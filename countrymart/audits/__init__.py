"""Data-quality audits of deliveries, landed sources, a pending load and the stored warehouse."""
