"""Repair, convert and analyse game reviews serialized as Python dict literals."""
