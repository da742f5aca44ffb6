"""Capacity utilization per grade: roster counts compared with budgeted seats."""
