"""Sine/cosine encoding of joint angles in degrees, and forward kinematics for the planar two-joint arm."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagrip.functions.names import quoted


def encode_angles(angles_col: str, num_joints: int) -> Column:
    """Encode the first ``num_joints`` angles of an array column as interleaved sine and cosine values."""
    exprs = (
        f"{func}(radians({quoted(angles_col)}[{joint}]))"
        for joint in range(num_joints)
        for func in ("sin", "cos")
    )
    return F.expr(f"array({', '.join(exprs)})")


def decode_angle(sin_col: str, cos_col: str) -> Column:
    """Decode a sine and cosine into an angle in (-180, 180]; return 0 if both are zero."""
    angle_expr = f"degrees(atan2({quoted(sin_col)}, {quoted(cos_col)}))"
    return F.expr(f"coalesce(nullif({angle_expr}, -180D), -{angle_expr})")


@dataclass(frozen=True)
class PlanarArm:
    """A two-joint arm that moves in a plane, with link lengths in millimetres."""

    upper_link: float = 400.0
    lower_link: float = 300.0
    elbow_limits: tuple[float, float] = (0.0, 180.0)

    @property
    def reach(self) -> float:
        return self.upper_link + self.lower_link

    def tip(self, shoulder_col: str, elbow_col: str) -> tuple[Column, Column]:
        """Compute the tip's x and y coordinates from the two joint angle columns."""
        upper_angle = f"radians({quoted(shoulder_col)})"
        lower_angle = f"radians({quoted(shoulder_col)} + {quoted(elbow_col)})"
        return (
            F.expr(
                f"{self.upper_link}D * cos({upper_angle}) + {self.lower_link}D * cos({lower_angle})"
            ),
            F.expr(
                f"{self.upper_link}D * sin({upper_angle}) + {self.lower_link}D * sin({lower_angle})"
            ),
        )


TWO_JOINT_ARM = PlanarArm()
