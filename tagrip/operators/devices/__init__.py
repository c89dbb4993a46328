"""Operators for gripper fleet logs: light, proximity, control state, gestures and sensor registers.

Rows may arrive out of order and more than once. Rows with the same device and timestamp are duplicates.
"""
