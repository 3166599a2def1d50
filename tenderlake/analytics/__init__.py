"""Exact analyses beyond the dashboard: installments, customer life cycles, geography, products and sellers."""
