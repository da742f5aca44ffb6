"""Roster analytics for enrollment stays, staffing and multi-year enrollment trends."""
