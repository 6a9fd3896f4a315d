"""Exact spatial searches on the globe, implemented as equi-joins on 3D grid cells (cubes).

Distances are great-circle distances in metres. They are compared in whole millimetres, with ties
broken by the lowest station ID.
"""
