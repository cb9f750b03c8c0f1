"""DuckDB reference SQL for the saved map layers."""

from scoreatlas.plans.common_sql import FEATURES
from scoreatlas.plans.styling_sql import STYLED_FEATURES

SAVED_LAYERS = f"""
    SELECT layer, fid, sg_uf, nome, head_count, nota_med, fill, geometry
    FROM {STYLED_FEATURES} JOIN {FEATURES} USING (layer, fid)"""
