"""Distributed models for customer value, segmentation and campaign effects."""
