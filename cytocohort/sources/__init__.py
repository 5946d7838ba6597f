"""Readers and writers for deliveries, the store, published results and their versions."""
